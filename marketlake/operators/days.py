"""Helpers for the distinct dates in a batch. Their count is bounded regardless of batch size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A date or an ISO date string. Strings also support years beyond 9999, from malformed epochs.
Day = date | str


def collect_distinct_days(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct dates in `column` in ascending order."""
    return df.agg(distinct_days_agg(column)).first()[0]


def distinct_days_agg(column: str | Column) -> Column:
    """Return the aggregate used by `collect_distinct_days`, to add to an existing aggregation."""
    return F.sort_array(F.collect_set(column)).cast("array<string>")


def is_in_days(column: str, days: Sequence[Day]) -> Column:
    """Build a `column IN days` predicate from literals so it can be pushed down to the file scan.

    Pushdown rebases the ten dates skipped by the Gregorian cutover to a different date. The
    predicate therefore also includes that gap as a range, then filters exactly on epoch days.
    """
    if not days:
        return F.lit(False)
    date_literals = ", ".join(f"DATE'{day}'" for day in days)
    epoch_days = ", ".join(f"unix_date(DATE'{day}')" for day in days)
    in_gap = f"{column} > DATE'1582-10-04' AND {column} < DATE'1582-10-15'"
    return F.expr(
        f"({column} IN ({date_literals}) OR {in_gap}) AND unix_date({column}) IN ({epoch_days})"
    )


def get_month_starts(days: Sequence[Day]) -> set[str]:
    """Return the first day of each month that appears in `days`."""
    return {f"{str(day)[:-2]}01" for day in days}


def build_calendar(spark: SparkSession, days: Sequence[Day], column: str) -> DataFrame:
    """Build one row per day with `day_no`, `previous_day` and `next_day` within sorted `days`."""
    literals = ", ".join(f"'{day}'" for day in days)
    date_array = F.expr(f"CAST(array({literals}) AS array<date>)")
    day_no = F.col("id").cast("int")
    return spark.range(0, len(days), numPartitions=1).select(
        F.get(date_array, day_no).alias(column),
        day_no.alias("day_no"),
        F.get(date_array, day_no - 1).alias("previous_day"),
        F.get(date_array, day_no + 1).alias("next_day"),
    )
