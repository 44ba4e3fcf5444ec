"""Near-duplicate detection: connected components of the similar pairs found by a `MinHashScheme`.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
candidates, but a bucket can be huge, so its candidate pairs are never materialized:

1. Compare each member with the bucket's pivot, its most representative member. This connects most
   of a duplicate group.
2. If a bucket still spans several components, compare the members outside its largest component
   with all other members, so that no edge that could merge two components is missed.

Comparisons run in tiles of bounded size. Each tile prunes candidates by signature, verifies them on
the full shingle sets, and emits only the edges needed to connect its matches.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marketlake.llm.corpus import (
    document_key,
    pack_input_row,
    text_or_empty,
    with_results,
)
from marketlake.llm.minhash import N_HASHES, MinHashScheme
from marketlake.llm.ragged import flatten_binary_array, concat_ranges
from marketlake.llm.shuffles import stored, with_group_aggregates, workspace
from marketlake.operators.components import connected_components
from marketlake.operators.joins import lookup_join, disable_broadcast
from marketlake.session import shuffle_partitions

# Approximate limit on the hashes per side of a tile, counting both shingles and signatures.
TILE_HASHES = 1_000_000


def near_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the component's minimum `doc_id`, and `kept` is true for rows with that id. A
    text that is null or has no words has no shingles and forms a singleton component. A row with a
    null id is matched like any other, but `component_id` is null only if the component has no other
    id. Duplicate rows are all returned, with the same result. Texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _assign_duplicate_groups(docs, scheme).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the earliest row of each group, with all columns. Identical rows are deduplicated."""
    first_doc_keys = (
        _assign_duplicate_groups(docs, scheme)
        .filter(F.col("doc") == F.col("first"))
        .select("doc")
        .distinct()
    )
    rows = docs.select(pack_input_row(), document_key()).dropDuplicates(["doc"])
    return with_results(rows.join(disable_broadcast(stored(first_doc_keys)), "doc"))


def _assign_duplicate_groups(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    texts = docs.select(
        "doc_id", document_key(), text_or_empty().cast("binary").alias("text")
    )
    with workspace(docs.sparkSession) as store_result:
        rows = stored(_compute_sketches(texts, scheme))
        components = _find_components(texts, stored(_bucket_members(rows)), scheme)
        labelled = lookup_join(
            rows.drop("buckets"), components, ["node"], "doc", how="left"
        )
        labelled = store_result(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
    aggregates = [F.min("doc_id").alias("component_id"), F.min("doc").alias("first")]
    return with_group_aggregates(labelled, ["component"], "doc", aggregates)


def _find_components(
    texts: DataFrame, members: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge."""
    profiles = disable_broadcast(
        stored(_build_candidate_profiles(texts, members, scheme))
    )
    components = stored(
        connected_components(
            _find_similarity_edges(_build_pivot_groups(members), profiles, scheme)
        )
    )
    unresolved_groups = stored(_build_cross_component_groups(members, components))
    if (
        unresolved_groups.isEmpty()
        or (
            cross_edges := stored(
                _find_similarity_edges(unresolved_groups, profiles, scheme)
            )
        ).isEmpty()
    ):
        return components
    return stored(connected_components(cross_edges.union(components)))


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Compute each row's `n_shingles`, `node` (a digest of its shingle set) and LSH `buckets`."""

    @F.arrow_udf("struct<n_shingles: long, digest: binary, buckets: array<long>>")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        sizes, digests, buckets = [], [], []
        for text in batch:
            shingles = scheme.shingles(text.as_py())
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles) if len(shingles) else None)
            buckets.append(
                scheme.band_keys(scheme.signature(shingles)) if len(shingles) else None
            )
        types = pa.int64(), pa.binary(), pa.list_(pa.int64())
        fields = list(map(pa.array, (sizes, digests, buckets), types))
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "buckets"])

    singleton_id = F.unhex(F.md5(F.col("doc").cast("string")))
    node = F.coalesce("sketch.digest", singleton_id).alias("node")
    sketched = texts.withColumn("sketch", compute_sketch("text"))
    return sketched.select("doc_id", "doc", "sketch.n_shingles", node, "sketch.buckets")


def _bucket_members(rows: DataFrame) -> DataFrame:
    """Return the members of each multi-node `bucket`, with its `band`, `size` and `pivot`."""
    nodes = rows.groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("buckets").alias("buckets")
    )
    members = stored(nodes).select(
        "node", "doc", F.posexplode("buckets").alias("band", "bucket")
    )
    size_agg = [F.count("*").alias("size")]
    candidates = with_group_aggregates(
        members, ["bucket"], "node", size_agg, having=F.col("size") > 1
    )
    # Pick the pivot by total bucket size: an original text shares the most buckets with its copies.
    candidates = stored(
        candidates.withColumn("reach", F.sum("size").over(Window.partitionBy("node")))
    )
    pivot = F.max(F.struct("reach", "node"))["node"].alias("pivot")
    return with_group_aggregates(candidates, ["bucket"], "node", [pivot]).drop("reach")


def _build_candidate_profiles(
    texts: DataFrame, members: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Compute each candidate node's full shingle set and MinHash signature, packed as binary."""

    @F.arrow_udf("struct<shingles: binary, signature: binary>")
    def compute_profile(batch: pa.Array) -> pa.Array:
        shingle_sets = [scheme.shingles(text.as_py()) for text in batch]
        columns = shingle_sets, map(scheme.signature, shingle_sets)
        fields = [
            pa.array(map(np.ndarray.tobytes, column), pa.binary()) for column in columns
        ]
        return pa.StructArray.from_arrays(fields, ["shingles", "signature"])

    candidate_keys = disable_broadcast(stored(members.select("node", "doc").distinct()))
    candidates = (
        texts.join(candidate_keys, "doc")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    profiles = candidates.withColumn("profile", compute_profile("text")).select(
        "node", "profile.*"
    )
    return profiles.withColumn("n_hashes", F.floor(F.length("shingles") / 8) + N_HASHES)


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, in which it probes every node in its buckets."""
    return (
        members.select(F.col("pivot").alias("group"), "node")
        .distinct()
        .withColumns(
            {
                "band": F.lit(0),
                "label": F.col("node"),
                "probes": F.col("node") == F.col("group"),
            }
        )
    )


def _build_cross_component_groups(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build one comparison group per bucket whose non-pivot members span several components."""
    labelled = stored(
        members.filter((F.col("size") > 2) & (F.col("node") != F.col("pivot")))
        .join(disable_broadcast(components), "node", "left")
        .select(
            "bucket", "band", "node", F.coalesce("component", "node").alias("label")
        )
    )
    largest = F.max(F.struct("count", "label"))["label"].alias("largest")
    mixed_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(largest, F.count("*").alias("n_labels"))
        .filter(F.col("n_labels") > 1)
    )
    is_probe = (F.col("label") != F.col("largest")).alias("probes")
    mixed_members = lookup_join(labelled, mixed_buckets, ["bucket"], spread_by="node")
    return mixed_members.select(
        F.col("bucket").alias("group"), "band", "node", "label", is_probe
    )


def _find_similarity_edges(
    groups: DataFrame, profiles: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return edges (`a`, `b`) between the labels of similar probes and members in each group.

    Each group is tiled into a grid, with blocks of probes as rows and blocks of all members as
    columns. A small probe set is cheap to replicate, so its group's members are split into smaller
    blocks and distributed over more tasks.
    """
    weight = F.least("n_hashes", F.lit(TILE_HASHES))
    probe_weight = F.sum(F.when(F.col("probes"), weight))
    weight_per_task = F.sum(weight) / shuffle_partitions(groups.sparkSession)
    target_weight = F.greatest(probe_weight, weight_per_task, F.lit(TILE_HASHES // 16))
    weight_per_column = F.least(target_weight, F.lit(TILE_HASHES))
    grid_shape = [
        F.ceil(probe_weight / TILE_HASHES).cast("int").alias("n_rows"),
        F.ceil(F.sum(weight) / weight_per_column).cast("int").alias("n_cols"),
    ]
    member_sizes = stored(groups.join(profiles, "node").drop("shingles", "signature"))

    def assign_tile(row: Column, col: Column, as_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), col.alias("col"), F.lit(as_probe).alias("as_probe")
        )

    node_row, node_col = (
        F.pmod(F.hash("node"), count) for count in ("n_rows", "n_cols")
    )
    rows, cols = (
        F.sequence(F.lit(0), F.col(count) - 1) for count in ("n_rows", "n_cols")
    )
    member_tiles = F.transform(rows, lambda row: assign_tile(row, node_col, False))
    probe_tiles = F.transform(cols, lambda col: assign_tile(node_row, col, True))
    assignments = F.when(
        F.col("probes"), F.concat(probe_tiles, member_tiles)
    ).otherwise(member_tiles)
    return (
        with_group_aggregates(member_sizes, ["group"], "node", grid_shape)
        .join(profiles, "node")
        .select(*groups.columns, "shingles", "signature", F.inline(assignments))
        .groupBy("group", "row", "col")
        .applyInArrow(
            lambda tile_rows: _Tile(tile_rows, scheme).links(), "a binary, b binary"
        )
    )


class _Tile:
    """Compares a block of probes with a block of members in a single task."""

    def __init__(self, tile_rows: pa.Table, scheme: MinHashScheme):
        # A probe is only compared with members sorted after it, so probe pairs are compared once.
        self._seats = tile_rows.sort_by(
            [("probes", "descending"), ("node", "ascending")]
        )
        self._scheme = scheme
        self._signatures = (
            self._packed("signature")[0].view(np.uint32).reshape(-1, N_HASHES)
        )

    def links(self) -> pa.Table:
        labels = self._seats["label"].combine_chunks().dictionary_encode()
        component_ids = labels.indices.to_numpy().copy()
        is_probe = self._seats["as_probe"].to_numpy()
        # A pair that shares several buckets is only compared in the earliest band.
        band = self._seats["band"][0].as_py()
        earlier_bands = self._scheme.band_keys(self._signatures)[:, :band]

        members, edges = np.flatnonzero(~is_probe), []
        for probe in np.flatnonzero(is_probe):
            candidates = members[
                (members > probe) & (component_ids[members] != component_ids[probe])
            ]
            candidates = candidates[
                (earlier_bands[candidates] != earlier_bands[probe]).all(axis=1)
            ]
            candidates = self._scheme.survivors(
                self._signatures[probe], self._signatures, candidates
            )
            if len(candidates):
                matched_ids = np.unique(
                    component_ids[candidates[self._are_alike(probe, candidates)]]
                )
                edges += [(component_ids[probe], label) for label in matched_ids]
                component_ids[np.isin(component_ids, matched_ids)] = component_ids[
                    probe
                ]
        a, b = np.array(edges, int).reshape(-1, 2).T
        return pa.table(
            {"a": labels.dictionary.take(a), "b": labels.dictionary.take(b)}
        )

    def _packed(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        return flatten_binary_array(self._seats[column].combine_chunks())

    @cached_property
    def _sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The flattened shingle sets as dense ids, their offsets and a reusable membership mask."""
        data, offsets = self._packed("shingles")
        encoded = pa.array(data.view(np.uint64)).dictionary_encode()
        return (
            encoded.indices.to_numpy(),
            offsets // 8,
            np.zeros(len(encoded.dictionary), bool),
        )

    def _are_alike(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        shingles, offsets, in_probe = self._sets
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        sizes = np.diff(offsets)[candidates]
        in_probe[probe_shingles] = True
        hits = in_probe[shingles[concat_ranges(offsets[candidates], sizes)]]
        in_probe[probe_shingles] = False
        n_common = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=int)
        return self._scheme.are_alike(n_common, len(probe_shingles), sizes)
