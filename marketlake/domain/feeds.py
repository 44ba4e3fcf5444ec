"""Cleaning steps shared across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null
from marketlake.operators.dedupe import deduplicate
from marketlake.schemas import SOURCE_RECORD_KEY


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by their source record key."""
    return deduplicate(
        feed, [name for name in SOURCE_RECORD_KEY if name in feed.columns]
    )


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def blanks_to_null(feed: DataFrame, max_length: int | None = None) -> DataFrame:
    """Replace strings that are blank or longer than `max_length` with null."""
    return feed.withColumns(
        {
            name: blank_to_null(F.col(name), max_length)
            for name in get_string_columns(feed)
        }
    )
