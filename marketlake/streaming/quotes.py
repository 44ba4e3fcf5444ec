"""Streaming tables built from bars, deduplicated to the latest bar per ticker and trade date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.domain.bars import with_trade_date
from marketlake.operators.days import collect_distinct_days
from marketlake.operators.dedupe import last_per_key
from marketlake.schemas import Field, TableSpec
from marketlake.sources.scratch import held
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import runner

DAILY_ACTIVITY = TableSpec(
    "daily_activity",
    (
        Field("trade_date", "date", required=True),
        Field("n_tickers", "bigint"),
        Field("total_volume", "double"),
        Field("total_trades", "bigint"),
        Field("n_otc", "bigint"),
    ),
    key=("trade_date",),
)

LATEST_QUOTES = TableSpec(
    "latest_quotes",
    (
        Field("ticker", required=True),
        Field("last_date", "date"),
        Field("last_close", "double"),
        Field("last_seq", "bigint"),
        Field("previous_date", "date"),
        Field("previous_close", "double"),
        Field("previous_seq", "bigint"),
        Field("daily_return", "double"),
    ),
    key=("ticker",),
)

_TICKER_DAY = ("ticker", "trade_date")

# Stores the latest bar per ticker and trade date from each micro-batch.
_ACTIVITY_BARS = TableSpec(
    "daily_activity_bars",
    (
        Field("ticker", required=True),
        Field("trade_date", "date", required=True),
        Field("seq", "bigint", required=True),
        Field("volume", "double", required=True),
        Field("n_trades", "bigint", required=True),
        Field("is_otc", "boolean"),
    ),
    key=("seq",),
    dated_by="trade_date",
)

_QUOTE_SLOTS = ("last", "previous")


def start_daily_activity(
    warehouse: Warehouse, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the `daily_activity` stream. Each micro-batch recomputes only the affected dates."""
    bars_table = warehouse.table(_ACTIVITY_BARS)
    totals_table = warehouse.upsert_table(DAILY_ACTIVITY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(_latest_per_day(batch_df), warehouse.spark) as new_bars:
            affected_dates = collect_distinct_days(new_bars, "trade_date")
            bars_table.append(new_bars)
        runner.upsert_batch(
            totals_table,
            _daily_totals(_latest_per_day(bars_table.read(affected_dates))),
            batch_id,
        )

    valid_bars = with_trade_date(bars).dropna(
        subset=[*_TICKER_DAY, "volume", "n_trades"]
    )
    valid_bars = valid_bars.select(_ACTIVITY_BARS.columns)
    return runner.start(
        warehouse, DAILY_ACTIVITY.name, valid_bars, process_batch, every
    )


def start_latest_quotes(
    warehouse: Warehouse, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the `latest_quotes` stream, tracking each ticker's last two closes and daily return.

    Only two daily closes are stored per ticker, since an older date can never re-enter the top two.
    """
    quotes_table = warehouse.upsert_table(LATEST_QUOTES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(_latest_per_day(batch_df), warehouse.spark) as new_bars:
            existing_quotes = quotes_table.read().join(new_bars, "ticker", "left_semi")
            closes = _latest_per_day(
                new_bars.unionByName(_quotes_to_closes(existing_quotes))
            )
            runner.upsert_batch(quotes_table, _closes_to_quotes(closes), batch_id)

    valid_bars = with_trade_date(bars.filter(F.col("close_price") > 0)).dropna(
        subset=_TICKER_DAY
    )
    valid_bars = valid_bars.select(*_TICKER_DAY, "close_price", "seq")
    return runner.start(warehouse, LATEST_QUOTES.name, valid_bars, process_batch, every)


def _latest_per_day(bars: DataFrame) -> DataFrame:
    return last_per_key(bars, _TICKER_DAY, ["seq"])


def _daily_totals(bars: DataFrame) -> DataFrame:
    return bars.groupBy("trade_date").agg(
        F.count("*").alias("n_tickers"),
        F.sum("volume").alias("total_volume"),
        F.sum("n_trades").alias("total_trades"),
        F.count_if("is_otc").alias("n_otc"),
    )


def _quotes_to_closes(quotes: DataFrame) -> DataFrame:
    def build_close_struct(prefix: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_date").alias("trade_date"),
            F.col(f"{prefix}_close").alias("close_price"),
            F.col(f"{prefix}_seq").alias("seq"),
        )

    return quotes.select(
        "ticker", F.inline(F.array(*map(build_close_struct, _QUOTE_SLOTS)))
    ).dropna()


def _closes_to_quotes(closes: DataFrame) -> DataFrame:
    ticker_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    columns_by_suffix = {"date": "trade_date", "close": "close_price", "seq": "seq"}
    return (
        closes.select(
            "ticker",
            F.row_number().over(ticker_window).alias("age"),
            *(
                F.col(column).alias(f"last_{suffix}")
                for suffix, column in columns_by_suffix.items()
            ),
            *(
                F.lead(column).over(ticker_window).alias(f"previous_{suffix}")
                for suffix, column in columns_by_suffix.items()
            ),
        )
        .filter(F.col("age") == 1)
        .withColumn("daily_return", F.col("last_close") / F.col("previous_close") - 1)
    )
