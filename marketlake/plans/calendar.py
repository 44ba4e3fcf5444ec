"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import calendar_attributes
from marketlake.operators.days import Day, build_calendar, collect_distinct_days
from marketlake.schemas import DIM_TIME
from marketlake.sources.warehouse import Warehouse

# Bar and news loads may run concurrently, and the calendar is the only table they share.
_WRITE_LOCK = Lock()


def build_calendar_rows(dates_df: DataFrame) -> DataFrame:
    """Build a calendar dimension row for each `batch_date`."""
    return DIM_TIME.conform(
        dates_df.withColumns(calendar_attributes(F.col("batch_date")))
    )


def add_dates(warehouse: Warehouse, days: Sequence[Day]) -> None:
    """Insert any `days` missing from the dimension. Gaps between them are not filled."""
    table = warehouse.table(DIM_TIME)
    with _WRITE_LOCK:
        missing_days = sorted(
            {str(day) for day in days}
            - set(collect_distinct_days(table.read(), "calendar_date"))
        )
        if missing_days:
            table.append(
                build_calendar_rows(
                    build_calendar(warehouse.spark, missing_days, "batch_date")
                )
            )
