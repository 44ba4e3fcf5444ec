"""Create, reset and inspect a warehouse."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.functions.dates import date_key
from marketlake.operators.joins import union_all
from marketlake.plans.calendar import build_calendar_rows
from marketlake.plans.candles import DAILY_CANDLES, MERGED_CANDLES
from marketlake.schemas import (
    ALL_TABLES,
    DIM_NEWS,
    DIM_TIME,
    FACT_CANDLES,
    LOADED_PAGES,
    NEWS_TABLES,
    REJECT_TABLES,
    TableSpec,
)
from marketlake.sources.dataset import Dataset
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.tables import empty_frame
from marketlake.sources.warehouse import Warehouse

# Historical news may have been loaded without validation, so importing it is opt-in.
DEFAULT_HISTORY = tuple(spec for spec in ALL_TABLES.values() if spec not in NEWS_TABLES)
FULL_HISTORY = tuple(ALL_TABLES.values())


def read_history(
    dataset: Dataset, spec: TableSpec, only: Collection[TableSpec] = DEFAULT_HISTORY
) -> DataFrame | None:
    """Read a table's historical extract, if any. `DIM_TIME` is derived from candles and news."""
    if spec not in only:
        return None
    if spec is DIM_TIME:
        date_sources = [
            table
            for table in (FACT_CANDLES, DIM_NEWS)
            if table in only and dataset.has(table)
        ]
        dates = [dataset.read(table).select("batch_date") for table in date_sources]
        return (
            build_calendar_rows(union_all(dates).dropna().distinct()) if dates else None
        )
    if not dataset.has(spec):
        return None
    if spec in (FACT_CANDLES, DIM_NEWS):
        return dataset.read(spec).withColumn("time_id", date_key(F.col("batch_date")))
    return dataset.read(spec)


def create_tables(
    warehouse: Warehouse,
    history: Dataset | None = None,
    only: Collection[TableSpec] = DEFAULT_HISTORY,
) -> None:
    """Create any of the twelve tables that don't exist, seeding them from `history`.

    Only the tables in `only` are seeded. Each table is created atomically, so an interrupted
    import can be completed by rerunning it.
    """

    def create_if_missing(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if not table.exists():
            seed_rows = read_history(history, spec, only) if history else None
            table.replace(
                empty_frame(warehouse.spark, spec) if seed_rows is None else seed_rows
            )

    run_concurrently(
        *(partial(create_if_missing, spec) for spec in ALL_TABLES.values())
    )


def reset_tables(warehouse: Warehouse) -> None:
    """Truncate the twelve tables, their reject tables and `daily_candles` without deleting files.

    Streams keep their checkpoints, so files they already processed must be reloaded by a batch job.
    """
    specs = (*ALL_TABLES.values(), *REJECT_TABLES, LOADED_PAGES, MERGED_CANDLES)
    tables = [*map(warehouse.table, specs), warehouse.upsert_table(DAILY_CANDLES)]
    run_concurrently(*(table.clear for table in tables))


def create_sandbox(
    dataset: Dataset, only: Collection[TableSpec] = DEFAULT_HISTORY
) -> Warehouse:
    """Create a temporary warehouse seeded with the dataset's tables, which are read in place."""

    @cache
    def get_history(spec: TableSpec) -> DataFrame | None:
        return read_history(dataset, spec, only)

    return Warehouse(dataset.spark, new_scratch_path(dataset.spark), get_history)


def row_counts(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    return union_all(
        warehouse.read(spec).agg(
            F.lit(spec.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for spec in specs
    )


def preview(warehouse: Warehouse, spec: TableSpec, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` rows of a table, ordered by primary key."""
    return warehouse.read(spec).orderBy(*spec.primary_key).limit(n_rows)


def load_date(spec: TableSpec) -> Column:
    """Return the load date expression for a feed or table, or null if it has no such column."""
    date_cols = [
        name
        for name in ("loaded_at", "batch_date", "calendar_date")
        if name in spec.columns
    ]
    return (
        (F.col(date_cols[0]) if date_cols else F.lit(None))
        .cast("date")
        .alias("load_date")
    )


def rows_by_load_date(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return the row count, `n_rows`, per `table_name` and `load_date`."""
    combined = union_all(
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"), load_date(spec)
        )
        for spec in specs
    )
    return combined.groupBy("table_name", "load_date").agg(F.count("*").alias("n_rows"))
