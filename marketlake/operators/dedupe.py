"""Deduplication by key.

Each task reduces its input to one row per key before the shuffle, so a heavily skewed key costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import lookup_join


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by `order`, nulls lowest. Tied rows must be identical."""
    # Spark optimises the filter into a window group limit, which also runs before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order`, nulls lowest. Tied rows must be identical."""
    return first_per_key(df, key, [F.desc(name) for name in order])


def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key. Rows with the same key must be identical."""
    return first_per_key(df, key, key)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows from a stream by numeric key, keeping the first. No watermark is used.

    Streaming `dropDuplicates` shuffles every duplicate to the task that holds the key's state, so
    each Arrow batch is first deduplicated locally, before the shuffle. Only the key column is
    sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    return stream_df.filter(
        is_first_occurrence.asNondeterministic()(key)
    ).dropDuplicates([key])


def last_values(columns: Iterable[str], order: str) -> list[Column]:
    """Return aggregate expressions for `order` and `columns` of a group's last row by `order`."""
    return [
        F.max(order).alias(order),
        *(F.max_by(name, order).alias(name) for name in columns),
    ]


def flag_duplicates(
    df: DataFrame, key: Sequence[str], order: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the key occurs earlier in `order`. Keys with nulls never match."""
    duplicate_keys_df = (
        df.dropna(subset=key)
        .groupBy(*key)
        .agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
        .drop("_last")
    )
    joined_df = lookup_join(df, duplicate_keys_df, key, spread_by=order, how="left")
    is_duplicate = F.coalesce(F.col(order) > F.col("_first"), F.lit(False))
    return joined_df.withColumn(flag_col, is_duplicate).drop("_first")
