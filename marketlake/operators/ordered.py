"""Running aggregates and as-of joins over keys that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import union_all
from marketlake.session import shuffle_partitions
from marketlake.sources.scratch import materialize

_CHUNK = "_chunk"


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by `key` and sorted by `order`, where a key can span multiple tasks.

    `split` range-partitions the rows into evenly sized chunks. Aggregates run within each chunk,
    then combine with a carry-over from earlier chunks, computed from one row per key and chunk.
    """

    key: str
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Chunk `df` for the other methods, materialising it because range bounds are sampled."""
        partitioned_df = df.repartitionByRange(self.key, *self.order)
        return materialize(partitioned_df.withColumn(_CHUNK, F.spark_partition_id()))

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add `output_col`, the maximum `value` over the key's preceding rows, or null if none."""
        partials_df = self._inside_and_carried(df, F.max, value)
        return partials_df.withColumn(
            output_col, F.greatest("_inside", "_carried")
        ).drop("_inside", "_carried")

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add `output_col`, the sum of `value` over the key's preceding rows, or 0 if none."""
        partials_df = self._inside_and_carried(df, F.sum, value)
        total = F.zeroifnull("_inside") + F.zeroifnull("_carried")
        return partials_df.withColumn(output_col, total).drop("_inside", "_carried")

    def _inside_and_carried(
        self, df: DataFrame, agg_func: Callable[[Column], Column], value: Column
    ) -> DataFrame:
        preceding_frame = (Window.unboundedPreceding, -1)
        within_chunk_window = (
            Window.partitionBy(self.key, _CHUNK)
            .orderBy(*self.order)
            .rowsBetween(*preceding_frame)
        )
        cross_chunk_window = (
            Window.partitionBy(self.key).orderBy(_CHUNK).rowsBetween(*preceding_frame)
        )
        carryover_df = (
            df.groupBy(self.key, _CHUNK)
            .agg(agg_func(value).alias("_carried"))
            .withColumn(
                "_carried", agg_func(F.col("_carried")).over(cross_chunk_window)
            )
            .dropna(subset="_carried")
        )
        return (
            # Partition by chunk id, since hashing could put several chunks of a hot key in one task.
            df.repartitionById(shuffle_partitions(df.sparkSession), _CHUNK).withColumn(
                "_inside", agg_func(value).over(within_chunk_window)
            )
            # Safe to broadcast: only keys spanning a boundary carry over, at most one row per chunk.
            .join(F.broadcast(carryover_df), [self.key, _CHUNK], "left")
        )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    at: Column,
    since: str,
    spread_by: str,
    ranked_by: str | None = None,
) -> DataFrame:
    """Left join each row to the version of its key that is effective at time `at`.

    The effective version has the latest `since` at or before `at`. A null `since` sorts first, and
    ties are broken by the greatest values in the remaining columns, in column order. If given,
    `ranked_by` replaces `since` for ranking the versions at or before `at`.
    Versions and rows are unioned into one timeline, so the cost is that of a sort regardless of
    skew on either side. `spread_by` distinguishes rows with the same key and time.
    """
    attributes = [name for name in versions_df.columns if name not in (key, since)]
    timeline_df = union_all(
        [
            versions_df.select(
                key,
                F.col(since).alias("_at"),
                F.lit(False).alias("_is_row"),
                F.struct(F.col(ranked_by or since).alias("_rank"), *attributes).alias(
                    "_version"
                ),
            ),
            df.withColumns({"_at": at, "_is_row": F.lit(True)}),
        ]
    )
    window = SplitWindow(key, ["_at", "_is_row", spread_by])
    matched_df = window.max_before(
        window.split(timeline_df), F.col("_version"), "_in_force"
    )
    version_cols = [F.col("_in_force")[name].alias(name) for name in attributes]
    return matched_df.filter("_is_row").select(*df.columns, *version_cols)
