"""Surrogate key generation without a database sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_new_ids(
    df: DataFrame, id_col: str, order: Sequence[str], above: int = 0
) -> DataFrame:
    """Add unique ids greater than `above` that increase with `order`, which must have no ties.

    Each sorted partition is numbered independently, which leaves gaps but avoids a single-partition
    window. A retried task sorts the same rows and so produces the same ids. Range boundaries can
    change between actions, so write the result before relying on its ids.
    """
    ids = F.monotonically_increasing_id() + F.lit(above + 1)
    return df.orderBy(*order).withColumn(id_col, ids)
