"""Enrich each bar with trailing 24-hour news sentiment, regardless of arrival order.

A stream-stream join would pair every bar of a ticker with every mention in range, which is
quadratic for a high-volume ticker. Running sums over a single merged timeline avoid that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.concurrency import run_concurrently
from marketlake.domain.bars import with_trade_date
from marketlake.domain.companies import filter_known_tickers
from marketlake.domain.news import (
    validate_items,
    extract_valid_ticker_entries,
    to_articles,
)
from marketlake.functions.dates import MILLIS_PER_DAY, utc_millis
from marketlake.operators.days import collect_distinct_days
from marketlake.operators.dedupe import deduplicate, last_per_key
from marketlake.operators.joins import union_all
from marketlake.schemas import DIM_COMPANIES, Field, TableSpec
from marketlake.sources.scratch import held
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import runner

_TICKER_TIME_FIELDS = (
    Field("ticker", required=True),
    Field("epoch_ms", "bigint", required=True),
    Field("trade_date", "date", required=True),
)
_SEQ = Field("seq", "bigint", required=True)

BARS_WITH_NEWS = TableSpec(
    "bars_with_news",
    (
        *_TICKER_TIME_FIELDS,
        Field("close_price", "double"),
        Field("n_mentions", "bigint"),
        Field("mean_sentiment", "double"),
    ),
    key=("ticker", "epoch_ms"),
    dated_by="trade_date",
)

_SEEN_BARS = TableSpec(
    "bars_with_news_bars",
    (*_TICKER_TIME_FIELDS, _SEQ, Field("close_price", "double")),
    key=("seq",),
    dated_by="trade_date",
)

_SEEN_MENTIONS = TableSpec(
    "bars_with_news_mentions",
    (
        *_TICKER_TIME_FIELDS,
        _SEQ,
        Field("entry_no", "int"),
        Field("sentiment_score", "double"),
    ),
    key=("seq", "entry_no"),
    dated_by="trade_date",
)

_TICKER_DAY = ["ticker", "trade_date"]


def start_bars_with_news(
    warehouse: Warehouse, bars: DataFrame, news: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the `bars_with_news` stream. Each micro-batch recomputes only the affected days."""
    seen_bars = warehouse.table(_SEEN_BARS)
    seen_mentions = warehouse.table(_SEEN_MENTIONS)
    table = warehouse.upsert_table(BARS_WITH_NEWS)
    is_bar = F.col("entry_no").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate(batch_df, _SEEN_MENTIONS.key)
        valid_df = filter_known_tickers(deduplicated_df, warehouse.read(DIM_COMPANIES))
        with held(valid_df, warehouse.spark) as events:
            # A bar affects only its own day; a mention also affects the next day.
            affected_df = _explode_day_offsets(
                events, F.when(is_bar, F.lit([0])).otherwise(F.lit([0, 1]))
            )
            affected_days, news_days = run_concurrently(
                lambda: collect_distinct_days(affected_df, "trade_date"),
                lambda: collect_distinct_days(
                    _explode_day_offsets(affected_df, F.lit([-1, 0])), "trade_date"
                ),
            )
            run_concurrently(
                lambda: seen_bars.append(events.filter(is_bar)),
                lambda: seen_mentions.insert_missing(
                    events.filter(~is_bar), affected_days
                ),
            )
            enriched_df = trailing_sentiment(
                seen_bars.read(affected_days), seen_mentions.read(news_days)
            )
            updates_df = enriched_df.join(
                affected_df.select(_TICKER_DAY).distinct(), _TICKER_DAY, "left_semi"
            )
            runner.upsert_batch(table, updates_df, batch_id)

    mentions = extract_valid_ticker_entries(to_articles(validate_items(news)))
    mentions = mentions.withColumn("epoch_ms", utc_millis(F.col("published_at")))
    event_stream = union_all(
        [
            with_trade_date(bars.dropna(subset="epoch_ms")).select(_SEEN_BARS.columns),
            with_trade_date(mentions).select(_SEEN_MENTIONS.columns),
        ]
    )
    return runner.start(
        warehouse, BARS_WITH_NEWS.name, event_stream, process_batch, every
    )


def trailing_sentiment(bars: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and `epoch_ms`, with trailing 24-hour mention aggregates.

    These cover the same day's mentions up to the bar's time of day and the previous day's after
    it. Mentions are pre-aggregated per timestamp, so a window partition is bounded by one
    ticker-day.
    """
    timestamp_key = [*_TICKER_DAY, "epoch_ms"]
    mention_totals = mentions.groupBy(timestamp_key).agg(
        F.count("*").alias("n"), F.sum("sentiment_score").alias("score")
    )
    timeline = union_all(
        [
            last_per_key(bars, timestamp_key, ["seq"]),
            _explode_day_offsets(mention_totals, F.lit([0, 1])),
        ]
    )

    is_bar = F.col("days_later").isNull()
    sort_keys = [F.pmod("epoch_ms", F.lit(MILLIS_PER_DAY)), is_bar]
    window = Window.partitionBy(_TICKER_DAY).rowsBetween(Window.unboundedPreceding, 0)
    asc_window = window.orderBy(sort_keys)
    desc_window = window.orderBy([key.desc() for key in sort_keys])

    def sum_last_24h(column: str) -> Column:
        same_day_sum = F.sum(F.when(F.col("days_later") == 0, F.col(column))).over(
            asc_window
        )
        previous_day_sum = F.sum(F.when(F.col("days_later") == 1, F.col(column))).over(
            desc_window
        )
        return F.zeroifnull(same_day_sum) + F.zeroifnull(previous_day_sum)

    return (
        timeline.withColumns(
            {"n_mentions": sum_last_24h("n"), "score": sum_last_24h("score")}
        )
        .filter(is_bar)
        .withColumn("mean_sentiment", F.try_divide("score", "n_mentions"))
        .select(BARS_WITH_NEWS.columns)
    )


def _explode_day_offsets(df: DataFrame, offsets: Column) -> DataFrame:
    """Explode `offsets` into `days_later` and shift `trade_date` by that many days."""
    exploded_df = df.withColumn("days_later", F.explode(offsets))
    return exploded_df.withColumn(
        "trade_date", F.date_add("trade_date", F.col("days_later"))
    )
