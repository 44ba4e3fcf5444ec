"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.stats import clamp
from marketlake.operators.joins import lookup_join

_ACCURACY = 10_000
_MARGIN = 3 / _ACCURACY


def exact_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute `n_values` and the exact `median` for each key, including null keys.

    Spark's built-in median buffers every distinct value of a group in one task. To limit that,
    approximate percentiles first give bounds guaranteed to contain the median. Clamping to those
    bounds preserves the median and cuts the distinct values to under 0.1% of the value count.
    """
    values_df = df.select(F.struct(*key).alias("_group"), value_col)
    bounds_df = values_df.groupBy("_group").agg(
        F.percentile_approx(value_col, [0.5 - _MARGIN, 0.5 + _MARGIN], _ACCURACY).alias(
            "_bounds"
        )
    )
    clamped_value = clamp(F.col(value_col), F.col("_bounds")[0], F.col("_bounds")[1])
    return (
        lookup_join(values_df, bounds_df, ["_group"], spread_by=value_col)
        .groupBy("_group")
        .agg(
            F.count(value_col).alias("n_values"),
            F.median(clamped_value).alias("median"),
        )
        .select("_group.*", "n_values", "median")
    )
