"""Load bars into the candle fact table and maintain one daily candle per ticker and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.domain.bars import validate_bars, to_candles, with_trade_date
from marketlake.domain.companies import VersionRule, highest_version
from marketlake.functions.dates import date_key
from marketlake.operators.days import distinct_days_agg
from marketlake.operators.dedupe import last_values
from marketlake.operators.joins import lookup_join, disable_broadcast
from marketlake.operators.rules import rejected
from marketlake.plans.calendar import add_dates
from marketlake.plans.load_report import LoadReport, held_batch
from marketlake.schemas import (
    BAR_BATCH,
    DIM_COMPANIES,
    FACT_CANDLES,
    LOAD_ORDER,
    PRICE_COLUMNS,
    REJECTED_BARS,
    Field,
    TableSpec,
)
from marketlake.sources.scratch import held_with_summary
from marketlake.sources.tables import UpsertTable
from marketlake.sources.warehouse import Warehouse

DAILY_CANDLES = TableSpec(
    "daily_candles",
    (
        Field("ticker", required=True),
        Field("trade_date", "date", required=True),
        Field("volume", "bigint", required=True),
        *(Field(price, "double", required=True) for price in PRICE_COLUMNS),
        Field("n_trades", "bigint", required=True),
        Field("is_otc", "boolean", required=True),
        Field("outcome", required=True),
        Field("n_superseded", "bigint", required=True),
        Field("seq", "bigint"),
        Field("candle_id", "bigint"),
    ),
    key=("ticker", "trade_date"),
    dated_by="trade_date",
)

# High-water marks: the maximum candle id of each completed merge from the candle fact table.
MERGED_CANDLES = TableSpec(
    "merged_candles", (Field("candle_id", "bigint"),), key=("candle_id",)
)

_MEASURE_COLUMNS = ("volume", *PRICE_COLUMNS, "n_trades", "is_otc")


def load_bars(
    warehouse: Warehouse,
    bars_df: DataFrame,
    version_rule: VersionRule = highest_version,
) -> LoadReport:
    """Load a batch of bars, spanning any number of days, into the candle fact table.

    Each candle tracks its source record, so reloading is idempotent and preserves its id.
    Rejected bars are written to `rejected_bars` and counted by reason in the report.
    """
    companies_df = warehouse.read(DIM_COMPANIES)
    validated_df = validate_bars(BAR_BATCH.conform(bars_df), companies_df, version_rule)
    with held_batch(FACT_CANDLES.name, validated_df) as (validated_df, days, report):
        if days:
            run_concurrently(
                lambda: _add_candles(warehouse, to_candles(validated_df), days),
                lambda: warehouse.table(REJECTED_BARS).insert_missing(
                    rejected(validated_df), days
                ),
            )
        return report


def _add_candles(warehouse: Warehouse, candles_df: DataFrame, days: list[str]) -> None:
    """Insert new candles, loading the calendar first to preserve referential integrity."""
    add_dates(warehouse, days)
    fact_df = candles_df.withColumn("time_id", date_key(F.col("batch_date")))
    warehouse.table(FACT_CANDLES).insert_missing(fact_df, days, LOAD_ORDER)


def merge_corrections(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Upsert the feed's bars into `daily_candles`, keeping the latest bar per ticker and date.

    Candles loaded since the previous merge are applied first, and the latest is used for dates
    with no bar. Only affected dates are read and only changed rows are written. Writes are
    append-only, so an interrupted run loses no data, and no record is counted twice.
    """
    table = warehouse.upsert_table(DAILY_CANDLES)
    watermark_table = warehouse.table(MERGED_CANDLES)
    companies_df = warehouse.read(DIM_COMPANIES)

    candles_df = warehouse.read(FACT_CANDLES).fillna({"is_otc": False})
    if (
        last_merged_id := watermark_table.read().agg(F.max("candle_id")).first()[0]
    ) is not None:
        candles_df = candles_df.filter(F.col("candle_id") > last_merged_id)
    tickers_df = companies_df.select("company_id", "ticker")
    _upsert_daily_candles(
        table,
        lookup_join(candles_df, tickers_df, ["company_id"], "candle_id"),
        "candle_id",
    )
    watermark_table.append(candles_df.agg(F.max("candle_id").alias("candle_id")))

    _upsert_daily_candles(
        table, to_candles(validate_bars(feed_df, companies_df)), "seq"
    )


def _upsert_daily_candles(
    table: UpsertTable, source_df: DataFrame, order_col: str
) -> None:
    """Upsert candles ordered by `candle_id`, or bars ordered by `seq`.

    Each target row stores a high-water mark for both columns. Records at or below it are skipped.
    """
    key = list(DAILY_CANDLES.key)
    source_df = with_trade_date(source_df).select(*key, *_MEASURE_COLUMNS, order_col)
    with held_with_summary(source_df, {"days": distinct_days_agg("trade_date")}) as (
        source_df,
        summary,
    ):
        target_df = table.read(summary["days"]).select(*key, F.struct("*").alias("old"))
        watermarks_df = target_df.select(*key, F.col("old")[order_col].alias("seen"))
        updates_df = (
            lookup_join(source_df, watermarks_df, key, spread_by=order_col, how="left")
            .filter(F.isnull("seen") | (F.col(order_col) > F.col("seen")))
            .groupBy(key)
            .agg(*last_values(_MEASURE_COLUMNS, order_col), F.count("*").alias("n_new"))
            .join(disable_broadcast(target_df), key, "left")
        )
        (other_order_col,) = {"seq", "candle_id"} - {order_col}
        keep_existing = F.lit(order_col == "candle_id") & F.isnotnull("old.seq")
        measures = {
            name: F.when(keep_existing, F.col("old")[name]).otherwise(F.col(name))
            for name in _MEASURE_COLUMNS
        }
        outcome = F.when(F.isnull("seq"), "kept").when(F.isnull("old"), "inserted")
        n_superseded = F.coalesce("old.n_superseded", F.lit(-1)) + F.col("n_new")
        table.upsert(
            updates_df.withColumns(
                {**measures, other_order_col: F.col("old")[other_order_col]}
            )
            .withColumn("outcome", outcome.otherwise("replaced"))
            .withColumns({"n_superseded": n_superseded, "revision": n_superseded})
        )
