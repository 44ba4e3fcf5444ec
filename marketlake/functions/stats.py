"""Aggregates that return null when undefined, instead of returning NaN or raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of `value`, or null if the weights sum to 0."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates can leave it just above 0 for a constant.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either side is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        clamp(coefficient, F.lit(-1.0), F.lit(1.0)),
    )


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp `value` between `low` and `high`, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_count(count: Column) -> Column:
    """Return ln(1 + count), treating negative counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))
