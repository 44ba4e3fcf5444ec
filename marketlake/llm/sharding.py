"""Partition documents into evenly sized shards, clustered by metadata as leaves of a k-d tree."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlake.llm.corpus import pack_input_row, text_or_empty, with_results
from marketlake.llm.shuffles import stored
from marketlake.operators.joins import lookup_join
from marketlake.operators.ordered import SplitWindow

TARGET_BYTES = 1 << 30

# Duplicates of a text stay in one shard unless their total size exceeds this fraction of a shard.
HEAVY_FRACTION = 1 / 32


def shard_manifest(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` within that shard.

    A row's size is the UTF-8 byte length of its text plus one. The shard count is `n_shards` if
    given, otherwise the number needed to meet `target_bytes` per shard. Each tree node is split at
    the byte-weighted median of the widest metadata column in `dimensions`, so a shard deviates from
    the mean size by less than the largest text or group of duplicates. The texts are not shuffled.

    A null text is treated as empty, null metadata sorts first, and ties are broken by text hash.
    Every row gets its own slot, even with a null or duplicate id; rows with the same id and text
    share a shard. Other columns are ignored, and empty input returns no rows.
    """
    rows = stored(docs.select("doc_id", _crc32(), *_metric_columns(dimensions)))
    assigned = _assign_shards(rows, rows, target_bytes, n_shards)
    columns = ["doc_id", "size", "text_crc32"]
    window = SplitWindow("shard", columns)
    numbered = window.sum_before(
        window.split(assigned.select(*columns, "shard")), F.lit(1), "slot"
    )
    return numbered.select(*columns, "shard", "slot")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> None:
    """Write the rows as Parquet under `<output_dir>/shard=<n>`, as assigned by `shard_manifest`.

    `output_dir` must not already exist. An existing `shard` column is replaced.
    """
    rows = docs.select(pack_input_row(), *_metric_columns(dimensions))
    assigned = _assign_shards(rows, stored(rows.drop("row")), target_bytes, n_shards)
    sharded = with_results(assigned, shard=F.col("shard"))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _crc32() -> Column:
    return F.crc32(text_or_empty().cast("binary")).alias("text_crc32")


def _metric_columns(dimensions: Sequence[str]) -> list[Column]:
    if not dimensions:
        raise ValueError("Name at least one metadata column to split on")
    return [
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.xxhash64(text_or_empty()).alias("copy_of"),
        F.xxhash64(text_or_empty(), "doc_id").alias("own"),
        F.struct(
            *(F.col(name).alias(f"d{i}") for i, name in enumerate(dimensions))
        ).alias("at"),
    ]


def _assign_shards(
    rows: DataFrame, metrics: DataFrame, target_bytes: int, n_shards: int | None
) -> DataFrame:
    """Add `shard` to `rows`, using a k-d tree built from their materialized `metrics`."""
    total_bytes = metrics.agg(F.sum("size")).first()[0] or 1
    n_shards = n_shards or math.ceil(total_bytes / target_bytes)
    heavy_keys = stored(
        metrics.groupBy("copy_of")
        .agg((F.sum("size") > total_bytes / n_shards * HEAVY_FRACTION).alias("heavy"))
        .filter("heavy")
    )

    def with_point(df: DataFrame) -> DataFrame:
        point = F.when(F.col("heavy"), F.col("own")).otherwise(F.col("copy_of"))
        return lookup_join(df, heavy_keys, ["copy_of"], "own", "left").withColumn(
            "point", point
        )

    points = with_point(metrics).groupBy("point")
    leaves = _build_partition_tree(
        points.agg(F.min("at").alias("at"), F.sum("size").alias("bytes")), n_shards
    )
    return lookup_join(with_point(rows), leaves, ["point"], spread_by="own")


def _build_partition_tree(points: DataFrame, n_shards: int) -> DataFrame:
    """Assign each `point` a `shard`, splitting level by level. A node's id is its first shard."""
    points = stored(
        points.withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
    )
    root_extents = points.agg(F.array(*_extents(points))).first()[0]
    for _ in range((n_shards - 1).bit_length()):
        points = stored(_split_nodes(points, root_extents))
    return points.select("point", "shard")


def _extents(points: DataFrame) -> list[Column]:
    """Build a node's extent aggregate per dimension: range if numeric, else based on cardinality."""

    def compute_extent(column: Column, is_numeric: bool) -> Column:
        if is_numeric:
            return F.max(column.cast("double")) - F.min(column.cast("double"))
        return (F.approx_count_distinct(F.xxhash64(column)) - 1).cast("double")

    return [
        compute_extent(F.col("at")[field.name], isinstance(field.dataType, NumericType))
        for field in points.schema["at"].dataType
    ]


def _split_nodes(points: DataFrame, root_extents: Sequence[float | None]) -> DataFrame:
    """Split each multi-leaf node in two, sizing the children in proportion to their leaf counts."""
    relative_extents = [
        F.zeroifnull(extent) / (root or 1)
        for extent, root in zip(_extents(points), root_extents)
    ]
    widths = F.array(*relative_extents)
    nodes = points.groupBy("shard").agg(
        F.sum("bytes").alias("total"),
        (F.array_position(widths, F.array_max(widths)) - 1).alias("widest"),
    )
    # Dimensions differ in type, so the sort key has a field for each and only the widest is set.
    sort_fields = [
        F.when(F.col("widest") == i, F.col(f"at.d{i}"))
        for i in range(len(relative_extents))
    ]
    points = lookup_join(points, nodes, ["shard"], "point").withColumn(
        "along", F.struct(*sort_fields)
    )

    window = SplitWindow("shard", ["along", "point"])
    points = window.sum_before(window.split(points), F.col("bytes"), "before")
    n_leaves = F.col("n_leaves")
    n_left = F.ceil(n_leaves / 2).cast("int")
    in_right_child = F.col("before") + F.col("bytes") / 2 > F.col("total") * (
        n_left / n_leaves
    )
    return points.select(
        "point",
        "at",
        "bytes",
        (F.col("shard") + F.when(in_right_child, n_left).otherwise(0)).alias("shard"),
        F.when(in_right_child, n_leaves - n_left).otherwise(n_left).alias("n_leaves"),
    )
