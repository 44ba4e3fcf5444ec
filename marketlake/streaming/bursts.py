"""Sessionize each company's news mentions into bursts, with a maximum gap of one hour.

Spark's session windows emit a session only after the watermark has finalized it. Here a burst
stays open to late-arriving news, which may extend it or merge it with the next burst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.domain.companies import filter_known_tickers
from marketlake.domain.news import (
    extract_streaming_articles,
    extract_valid_ticker_entries,
)
from marketlake.functions.dates import utc_millis, timestamp_ntz_literal
from marketlake.schemas import DIM_COMPANIES, Field, TableSpec
from marketlake.sources.scratch import held
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import runner

MAX_GAP_MINUTES = 60

NEWS_BURSTS = TableSpec(
    "news_bursts",
    (
        Field("ticker", required=True),
        Field("burst_start", "timestamp_ntz", required=True),
        Field("burst_end", "timestamp_ntz"),
        Field("n_mentions", "bigint"),
        Field("mean_sentiment", "double"),
        Field("summed_sentiment", "double"),
        Field("start_date", "date", required=True),
    ),
    key=("ticker", "burst_start"),
    dated_by="start_date",
)

_GAP = f"INTERVAL {MAX_GAP_MINUTES} MINUTES"


def start_news_bursts(
    warehouse: Warehouse, news: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the `news_bursts` stream. Each micro-batch is merged into adjacent stored bursts."""
    table = warehouse.upsert_table(NEWS_BURSTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(_aggregate_into_slots(batch_df), warehouse.spark) as slots:
            valid_slots = filter_known_tickers(
                slots, warehouse.read(DIM_COMPANIES), "burst_start"
            )
            # Read the table as it was before this batch, so that a retry doesn't double-count.
            stored_bursts = _find_mergeable_bursts(table.read(before=batch_id), slots)
            runner.upsert_batch(
                table, _merge_bursts(stored_bursts, valid_slots), batch_id
            )

    mentions = extract_valid_ticker_entries(
        extract_streaming_articles(news, "ticker_sentiment")
    )
    mentions = mentions.select("ticker", "published_at", "sentiment_score")
    return runner.start(warehouse, NEWS_BURSTS.name, mentions, process_batch, every)


def _aggregate_into_slots(mentions: DataFrame) -> DataFrame:
    """Pre-aggregate mentions into tumbling windows (slots) the length of the maximum gap.

    A slot can never span two bursts, and each ticker has at most one row per hour regardless of
    its mention volume.
    """
    slot = F.floor(utc_millis(F.col("published_at")) / (MAX_GAP_MINUTES * 60_000))
    return mentions.groupBy("ticker", slot.alias("slot")).agg(
        F.min("published_at").alias("burst_start"),
        F.max("published_at").alias("burst_end"),
        F.count("*").alias("n_mentions"),
        F.sum("sentiment_score").alias("summed_sentiment"),
    )


def _find_mergeable_bursts(bursts: DataFrame, slots: DataFrame) -> DataFrame:
    min_start, max_end = slots.agg(F.min("burst_start"), F.max("burst_end")).first()
    if min_start is None:
        return bursts.filter(F.lit(False))
    return bursts.filter(
        (F.col("burst_end") >= timestamp_ntz_literal(min_start) - F.expr(_GAP))
        & (F.col("burst_start") <= timestamp_ntz_literal(max_end) + F.expr(_GAP))
    ).join(slots, "ticker", "left_semi")


def _merge_bursts(stored_bursts: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the bursts that contain `slots`, plus tombstones for the stored bursts they supersede.

    A merged burst takes the key of its earliest interval. Any later stored burst in it is deleted.
    """
    is_stored = F.col("slot").isNull()
    starts_burst = F.col("opens")
    ticker_window = Window.partitionBy("ticker").orderBy("burst_start", "slot")
    prev_max_end = F.max("burst_end").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("burst_start") > prev_max_end + F.expr(_GAP)
    burst_window = Window.partitionBy("ticker", "burst_no")
    return (
        stored_bursts.unionByName(slots, allowMissingColumns=True)
        .withColumn("opens", F.coalesce(exceeds_gap, F.lit(True)))
        .withColumn("burst_no", F.count_if(starts_burst).over(ticker_window))
        .withColumns(
            {
                "burst_end": F.max("burst_end").over(burst_window),
                "n_mentions": F.sum("n_mentions").over(burst_window),
                "summed_sentiment": F.sum("summed_sentiment").over(burst_window),
                "has_changed": F.bool_or(~is_stored).over(burst_window),
            }
        )
        .filter(F.col("has_changed") & (starts_burst | is_stored))
        .withColumns(
            {
                "is_deleted": ~starts_burst,
                "start_date": F.col("burst_start").cast("date"),
            }
        )
        .withColumn("mean_sentiment", F.col("summed_sentiment") / F.col("n_mentions"))
    )
