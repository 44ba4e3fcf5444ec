"""Helpers for long jobs to limit shuffle skew, clean up shuffle files and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.joins import disable_broadcast
from marketlake.sources.scratch import materialize, scratch_scope

# One salt per bit of a long. Adaptive query execution splits partitions that are still too large.
N_SALTS = 64

_MATERIALIZE_CONF = {
    # Otherwise Spark keeps the files of each corpus-sized shuffle until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies are in memory during transfer to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and delete upstream shuffle files."""
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(rows)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope whose materialized data is deleted on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, to outlive the block.
    """
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, stored)


def with_group_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    spread_by: str,
    aggregates: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add each group's `aggregates` to its rows, keeping only the groups that satisfy `having`.

    Unlike a window function, this never shuffles a whole group into one task. Rows are salted by
    `spread_by`, each task computes partial aggregates, and a group's result is replicated only to
    the salts that occur in the group. `rows` is read twice, and the group keys must not be null.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(N_SALTS)))
    salt_mask = F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")
    groups = salted.groupBy(*group_keys).agg(*aggregates, salt_mask)
    if having is not None:
        groups = groups.filter(having)
    all_salts = F.sequence(F.lit(0), F.lit(N_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("_salts", salt) == 1)
    replicated = groups.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted.join(disable_broadcast(replicated), [*group_keys, "_salt"]).drop(
        "_salt"
    )
