"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marketlake.plain_sql import load_sql

# Columns generated at load time. Their values are arbitrary, so the reference SQL may omit them.
GENERATED_COLUMNS = {
    "region_id",
    "exchange_id",
    "industry_id",
    "listing_id",
    "company_id",
    "loaded_at",
    "time_id",
    "candle_id",
    "topic_id",
    "news_id",
    "row_id",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet extract in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_strip_timezone, row)) for row in zip(*columns)]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_strictly_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: Callable, data_dir: str) -> None:
    cursor = connect(data_dir).execute(load_sql(query))
    columns = [column[0] for column in cursor.description]
    assert [name for name in result.columns if name in columns] == columns
    assert set(result.columns) - set(columns) <= GENERATED_COLUMNS
    assert_same_rows(collect_rows(result.select(columns)), cursor.fetchall())


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _strictly_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
