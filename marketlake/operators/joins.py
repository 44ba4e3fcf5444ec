"""Joins that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import shuffle_partitions
from marketlake.sources.scratch import materialize

# A hash bucket is skewed once it exceeds a quarter of the average rows per task. It is salted
# into splits small enough to balance across tasks, subject to a minimum target split size.
BUCKETS_PER_TASK = 32
SKEW_THRESHOLD_FRACTION = 1 / 4
SALT_SPLIT_FRACTION = 1 / 16
MIN_PIECE_ROWS = 20_000

TILE_ROWS = 1_000
INTERVAL_BUCKET_DAYS = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other_df`, using null-safe equality."""
    other_keys_df = other_df.select(*(F.col(name).alias(f"_{name}") for name in key))
    join_condition = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key]
    return rows.join(other_keys_df, join_condition, "left_anti")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of `rows` is within the session's `autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for use when both sides grow with the fact data.

    Spark estimates arrays at one element each, so it could broadcast millions of exploded rows.
    """
    return rows.hint("merge")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to `lookup_df`, which has one row per key.

    A small lookup is broadcast to avoid shuffling `rows`. Spark greatly overestimates the size of
    joined or aggregated data, so a lookup that appears too large is materialised and checked
    again. If it is still too large, the join is salted. `spread_by` is the column to salt on and
    should vary within a key. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if not fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return SaltedRows(rows, on, spread_by).join(lookup_df, how)


def flag_matches(
    rows: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`, true if the join key exists in `other_df`. Keys with nulls never match."""
    keys_df = other_df.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, keys_df, on, spread_by, "left").fillna({flag_col: False})


class SaltedRows:
    """The skewed side of a salted shuffle join, which spreads each hot key over several tasks.

    A single pass counts rows in a fixed number of hash buckets of the join key. Keys in a skewed
    bucket get a salt count proportional to its size, and only their lookup rows are replicated.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], spread_by: str):
        self._rows = rows
        self._on = list(on)
        self._spread_by = spread_by
        self._n_salts = self._count_salts()

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        if self._n_salts is None:
            return self._rows.join(lookup_df, self._on, how)
        # Salt with a hash, not a random number, so retried tasks partition rows the same way.
        salted_df = self._rows.withColumn(
            "_salt", F.pmod(F.hash(self._spread_by), self._n_salts)
        )
        replicated_df = lookup_df.withColumn("_salt", _explode_range(self._n_salts))
        return salted_df.join(replicated_df, [*self._on, "_salt"], how).drop("_salt")

    def _count_salts(self) -> Column | None:
        """Return an expression for each key's salt count, or None if no key needs salting."""
        n_tasks = shuffle_partitions(self._rows.sparkSession)
        # Both sides must hash the same key types, or equal keys could land in different buckets.
        dtypes = dict(self._rows.dtypes)
        key_cols = [F.col(name).cast(dtypes[name]) for name in self._on]
        bucket = F.pmod(F.xxhash64(*key_cols), F.lit(n_tasks * BUCKETS_PER_TASK)).cast(
            "int"
        )
        bucket_sizes = dict(self._rows.groupBy(bucket).count().collect())
        avg_rows_per_task = sum(bucket_sizes.values()) / n_tasks
        split_size = max(avg_rows_per_task * SALT_SPLIT_FRACTION, MIN_PIECE_ROWS)
        salt_map_entries = [
            f"{bucket_id}, {math.ceil(size / split_size)}"
            for bucket_id, size in bucket_sizes.items()
            if size > max(avg_rows_per_task * SKEW_THRESHOLD_FRACTION, split_size)
        ]
        if not salt_map_entries:
            return None
        return F.coalesce(
            F.try_element_at(F.expr(f"map({', '.join(salt_map_entries)})"), bucket),
            F.lit(1),
        )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, on: str, left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join where a key may be skewed on both sides.

    A skewed key is split into tiles of about `TILE_ROWS` rows per side, which can run in separate
    tasks. `left_id` and `right_id` identify the rows within a key on each side.
    """
    tagged_keys_df = union_all(
        [
            left_df.select(on, F.lit(True).alias("_left")),
            right_df.select(on, F.lit(False).alias("_left")),
        ]
    )
    tile_counts_df = materialize(
        tagged_keys_df.groupBy(on)
        .agg(
            F.ceil(F.count_if("_left") / TILE_ROWS).cast("int").alias("_n_row"),
            F.ceil(F.count_if(~F.col("_left")) / TILE_ROWS).cast("int").alias("_n_col"),
        )
        .filter(
            (F.least("_n_row", "_n_col") > 0) & (F.greatest("_n_row", "_n_col") > 1)
        )
    )
    if tile_counts_df.isEmpty():
        return left_df.join(disable_broadcast(right_df), on)

    def assign_tiles(
        rows: DataFrame, row_id: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            lookup_join(rows, tile_counts_df, [on], spread_by=row_id, how="left")
            .fillna(1, ["_n_row", "_n_col"])
            .withColumn(hashed_axis, F.pmod(F.hash(row_id), F.col(f"_n{hashed_axis}")))
            .withColumn(replicated_axis, _explode_range(F.col(f"_n{replicated_axis}")))
            .drop("_n_row", "_n_col")
            # Set the partition count explicitly so AQE doesn't coalesce tiles with small inputs.
            .repartition(shuffle_partitions(rows.sparkSession), on, "_row", "_col")
        )

    return (
        assign_tiles(left_df, left_id, "_row", "_col")
        .join(
            disable_broadcast(assign_tiles(right_df, right_id, "_col", "_row")),
            [on, "_row", "_col"],
        )
        .drop("_row", "_col")
    )


def interval_join(
    rows: DataFrame,
    intervals_df: DataFrame,
    key: str,
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each row to the interval with the same key where `start <= date_col < end`.

    Each distinct key and date is matched once, against the few intervals in its date bucket. The
    matches are then joined back, so a hot key can be salted even if all its rows share one date.
    """

    def to_date_bucket(value: Column) -> Column:
        return F.floor(F.unix_date(value) / INTERVAL_BUCKET_DAYS)

    rows = materialize(rows)
    covered_buckets = F.sequence(
        to_date_bucket(F.col(start)), to_date_bucket(F.date_sub(end, 1))
    )
    bucketed_intervals_df = intervals_df.filter(F.col(start) < F.col(end)).withColumn(
        "_bucket", F.explode(covered_buckets)
    )
    matches_df = (
        rows.select(key, date_col, to_date_bucket(F.col(date_col)).alias("_bucket"))
        .distinct()
        .join(disable_broadcast(bucketed_intervals_df), [key, "_bucket"])
        .filter((F.col(start) <= F.col(date_col)) & (F.col(date_col) < F.col(end)))
        .drop("_bucket")
    )
    hashed_df = rows.withColumn("_spread", F.hash(*rows.columns))
    return lookup_join(
        hashed_df, matches_df, [key, date_col], spread_by="_spread"
    ).drop("_spread")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
