"""Pack tokenised documents into as few training sequences as possible, with minimal splitting."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.bin_slack import plan_bins
from marketlake.llm.corpus import pack_input_row, text_or_empty, with_results
from marketlake.llm.encoders import ID_BYTES, CHUNK_BYTES, Encoder, pack_ids
from marketlake.llm.per_worker import WorkerCachedBroadcast
from marketlake.llm.ragged import (
    build_binary_array,
    flatten_binary_array,
    iter_chunk_slices,
    concat_ranges,
)
from marketlake.llm.shuffles import stored
from marketlake.operators.joins import disable_broadcast
from marketlake.operators.ordered import SplitWindow

_PLAN_COLUMNS = [
    "planned_length",
    "first_rank",
    "n_pieces",
    "per_bin",
    "first_bin",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row into `doc_id`, `piece`, `start`, `length` and packed `token_ids`.

    Each text is encoded in full and terminated with `end_id`. Only documents longer than `capacity`
    are split, into full-length pieces and a remainder. A null or empty text yields a single-token
    piece. Rows with null or duplicate ids each produce their own pieces. Other columns are ignored,
    and empty input returns no rows.
    """
    broadcast_encoder = WorkerCachedBroadcast(docs.sparkSession, encoder)
    end_token = pack_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        suffix = (pa.scalar(value, pa.large_binary()) for value in (end_token, b""))
        terminated = pc.binary_join_element_wise(
            broadcast_encoder.value.encode(batch["text"]), *suffix
        )
        ids, offsets = flatten_binary_array(terminated)
        piece_counts = -(-np.diff(offsets) // piece_bytes)
        piece_offsets = np.append(
            concat_ranges(offsets[:-1], piece_counts, piece_bytes), len(ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.repeat(np.arange(len(batch)), piece_counts)
                ),
                "piece": concat_ranges(
                    np.zeros_like(piece_counts), piece_counts
                ).astype(np.int32),
                "token_ids": build_binary_array(ids, piece_offsets).cast(pa.binary()),
            }
        )

    def tokenize_partition(batches):
        for batch in batches:
            yield from (
                tokenize_batch(batch[chunk])
                for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES)
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition, "doc_id long, piece int, token_ids binary"
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("token_ids") / ID_BYTES).cast("long").alias("length"),
        "token_ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by `length`, adding or replacing the `sequence_id` and `offset` columns.

    Spark counts the pieces of each length, `plan_bins` turns those counts (at most `capacity` of
    them) into packing patterns, and each piece is placed by its rank among pieces of the same
    length. Ranks come from a distributed sort, so lengths may be arbitrarily skewed.

    Sequence ids start at 0, and the pieces in a sequence are contiguous. Every row gets its own
    position, including duplicates; ties are broken by row hash. Raises ValueError if a length is
    null or outside 1 to `capacity`. Empty input returns no rows.
    """
    length = F.zeroifnull("length").cast("long").alias("length")
    rows = pieces.select(pack_input_row(), length).withColumn("tie", F.xxhash64("row"))
    # Row ids are non-deterministic, so materialize them before anything depends on them.
    rows = stored(rows.withColumn("row_no", F.monotonically_increasing_id()))
    plan = _build_packing_plan(rows, capacity)

    window = SplitWindow("length", ["tie", "row_no"])
    ranked = window.sum_before(window.split(rows.drop("row")), F.lit(1), "rank")
    relative_rank = F.col("rank") - F.col("first_rank")
    in_range = relative_rank.between(0, F.col("n_pieces") - 1)
    join_condition = (F.col("length") == F.col("planned_length")) & in_range
    placements = ranked.join(F.broadcast(plan), join_condition).select(
        "row_no",
        (F.col("first_bin") + F.floor(relative_rank / F.col("per_bin"))).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + relative_rank % F.col("per_bin") * F.col("length")
        ).alias("offset"),
    )
    packed = rows.join(disable_broadcast(placements), "row_no")
    return with_results(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `token_ids` and its pieces' `doc_ids` and `offsets`."""
    piece = F.struct("offset", "doc_id", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    token_ids = F.aggregate(
        "all.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.offset").alias("offsets"),
    )


def _build_packing_plan(rows: DataFrame, capacity: int) -> DataFrame:
    """Return the rank range and target position for each piece length in each packing pattern."""
    length_counts = dict(rows.groupBy("length").count().collect())
    next_rank, first_bin, entries = Counter(), 0, []
    for pattern, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            entry = (
                length,
                next_rank[length],
                per_bin * n_bins,
                per_bin,
                first_bin,
                offset,
            )
            entries.append(dict(zip(_PLAN_COLUMNS, entry)))
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        first_bin += n_bins
    schema = pa.schema([(name, pa.int64()) for name in _PLAN_COLUMNS])
    return rows.sparkSession.createDataFrame(pa.Table.from_pylist(entries, schema))
