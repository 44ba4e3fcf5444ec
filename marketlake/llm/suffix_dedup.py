"""Exact substring deduplication using longest previous factor (LPF) arrays.

A single suffix array is several times the size of the corpus. Instead, suffixes are partitioned by
the minimizer of their first `min_bytes` (the anchor), so suffixes that share a prefix of that
length always land in the same partition. Adjacent suffixes usually share an anchor and are
shuffled together as one text segment.

1. Shuffle only anchors and offsets first. A segment with a unique anchor cannot have a match.
2. Split skewed anchors (too many distinct segments, as at the boundary of a common passage) using
   longer anchors. At full length, all segments with the same anchor are identical.
3. Deduplicate identical segments to the earliest, so a text may have any number of duplicates.
4. Build a suffix array for each bucket of anchors and derive the LPF array from it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import document_key, text_or_empty
from marketlake.llm.ragged import flatten_binary_array, concat_ranges
from marketlake.llm.shuffles import stored, with_group_aggregates, workspace
from marketlake.llm.suffix_arrays import anchored_runs, longest_previous_factors
from marketlake.operators.joins import lookup_join, disable_broadcast, union_all

# Maximum distinct segments per anchor, and the target average per bucket.
BUCKET_STRETCHES = 1_000

_SPAN_SCHEMA = "doc struct<rank:long,hash:long>, start int, end int"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes for each row.

    A UTF-8 byte is removed if it falls in a `min_bytes` window that also occurs at an earlier
    position in `doc_id` order, or at any other position if `keep_first` is false. Matches may
    overlap or occur within one document, but never cross document boundaries. All matches are
    computed on the original input. Spans are maximal [`start`, `end`) ranges and may split a
    multi-byte character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Null ids sort
    last. Rows with the same id and text get the same result: they are duplicates, but neither
    precedes the other. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", document_key(), text_or_empty().cast("binary").alias("bytes")
    )
    with workspace(docs.sparkSession) as store_result:
        removed = store_result(
            _merged(_find_repeated_spans(texts.drop("doc_id"), min_bytes, keep_first))
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        cleaned = (
            _remove_spans(text.as_py(), spans.as_py())
            for text, spans in zip(texts, all_spans)
        )
        return pa.array(cleaned, pa.binary(), size=len(texts))

    empty_spans = F.array().cast(removed.schema["removed"].dataType)
    return texts.join(disable_broadcast(removed), "doc", "left").select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.coalesce("removed", empty_spans).alias("removed"),
        remove_spans_udf("bytes", "removed").alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    with workspace(texts.sparkSession) as store_result:
        segments = store_result(_find_shared_anchor_segments(texts, min_bytes))
    segments = _spread(segments, min_bytes)
    with workspace(texts.sparkSession) as store_result:
        partial_spans = store_result(
            _find_partial_duplicate_spans(segments, min_bytes, keep_first)
        )
    return partial_spans.unionByName(_find_exact_duplicate_spans(segments, keep_first))


def _remove_spans(text: bytes, spans: list[dict] | None) -> bytes:
    starts = [0, *(span["end"] for span in spans or ())]
    ends = [*(span["start"] for span in spans or ()), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))


def _place() -> Column:
    return F.struct("doc", "start")


def _with_digest(segments: DataFrame) -> DataFrame:
    return segments.withColumn("digest", F.xxhash64("bytes"))


def _extract_byte_slices(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    data, offsets = flatten_binary_array(texts)
    view = memoryview(data)
    bounds = (offsets[rows] + [starts, ends]).T.tolist()
    return pa.array([view[start:end].tobytes() for start, end in bounds], pa.binary())


def _split_by_anchor(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, with_bytes: bool
) -> DataFrame:
    """Split each row's `bytes`, located at offset `start` in `doc`, into single-anchor segments."""

    def split_batches(batches):
        for batch in batches:
            base_offsets = batch["start"].to_numpy()
            runs = anchored_runs(batch["bytes"], min_bytes, anchor_bytes)
            for rows, anchors, starts, ends, recurs in runs:
                columns = {
                    "doc": batch["doc"].take(rows),
                    "start": (base_offsets[rows] + starts).astype(np.int32),
                    "end": (base_offsets[rows] + ends).astype(np.int32),
                    "anchor": anchors,
                }
                if with_bytes:
                    columns["bytes"] = _extract_byte_slices(
                        batch["bytes"], rows, starts, ends
                    )
                else:
                    columns["recurs"] = recurs
                yield pa.record_batch(columns)

    last_column = "bytes binary" if with_bytes else "recurs boolean"
    return texts.mapInArrow(
        split_batches, f"{_SPAN_SCHEMA}, anchor long, {last_column}"
    )


def _find_shared_anchor_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, including their bytes."""
    full_texts = texts.withColumn("start", F.lit(0))
    runs = stored(
        _split_by_anchor(
            full_texts, min_bytes, math.ceil(min_bytes / 2), with_bytes=False
        )
    )
    is_repeated = ((F.count("*") > 1) | F.bool_or("recurs")).alias("again")
    shared_runs = with_group_aggregates(
        runs, ["anchor"], "doc", [is_repeated], having=F.col("again")
    )
    run = F.struct("start", "end", "anchor")
    runs_by_doc = stored(
        shared_runs.groupBy("doc").agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )

    def extract_segments(batches):
        for batch in batches:
            all_rows = batch["runs"].value_parent_indices()
            all_runs = batch["runs"].flatten()
            for offset in range(0, len(all_runs), 10_000):
                rows = all_rows.slice(offset, 10_000).to_numpy()
                starts, ends, anchors = all_runs.slice(offset, 10_000).flatten()
                slices = _extract_byte_slices(
                    batch["bytes"], rows, starts.to_numpy(), ends.to_numpy()
                )
                columns = [batch["doc"].take(rows), starts, ends, anchors, slices]
                yield pa.record_batch(
                    columns, names=["doc", "start", "end", "anchor", "bytes"]
                )

    with_runs = texts.join(disable_broadcast(runs_by_doc), "doc")
    return _with_digest(
        with_runs.mapInArrow(
            extract_segments, f"{_SPAN_SCHEMA}, anchor long, bytes binary"
        )
    )


def _spread(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Split skewed anchors until none has more than `BUCKET_STRETCHES` distinct segments."""
    balanced_parts = []
    for anchor_bytes in (math.ceil(min_bytes * 0.9), min_bytes):
        anchor_sizes = segments.groupBy("anchor").agg(
            F.count_distinct("digest").alias("n")
        )
        skewed_anchors = stored(
            anchor_sizes.filter(F.col("n") > BUCKET_STRETCHES).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        balanced_parts.append(
            lookup_join(segments, skewed_anchors, ["anchor"], "doc", "left_anti")
        )
        skewed_segments = lookup_join(
            segments, skewed_anchors, ["anchor"], "doc", "left_semi"
        )
        split_segments = _split_by_anchor(
            skewed_segments, min_bytes, anchor_bytes, with_bytes=True
        )
        segments = stored(_with_digest(split_segments))
    return union_all([*balanced_parts, segments])


def _find_exact_duplicate_spans(segments: DataFrame, keep_first: bool) -> DataFrame:
    """Return the spans of segments that are duplicated in full."""
    aggregates = [F.min(_place()).alias("earliest"), F.count("*").alias("n")]
    duplicates = with_group_aggregates(
        segments, ["anchor", "digest"], "doc", aggregates, F.col("n") > 1
    )
    if keep_first:
        duplicates = duplicates.filter(_place() > F.col("earliest"))
    return duplicates.select("doc", "start", "end").distinct()


def _find_partial_duplicate_spans(
    segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return spans repeated among distinct segments, located at each segment's first occurrence."""

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("doc", "ascending"), ("start", "ascending")])
        data, offsets = flatten_binary_array(bucket["bytes"].combine_chunks())
        positions = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
        lengths, sources = longest_previous_factors(data, positions, min_bytes)
        is_repeated = lengths == min_bytes
        if not keep_first:
            is_repeated[sources[is_repeated]] = True

        match_positions = positions[is_repeated]
        rows = np.searchsorted(offsets, match_positions, side="right") - 1
        doc_offsets = match_positions - offsets[rows] + bucket["start"].to_numpy()[rows]
        # Add the row index so a segment's last window never merges with the next segment's first.
        is_span_start = np.diff(match_positions + rows, prepend=-2) > 1
        return pa.table(
            {
                "doc": bucket["doc"].take(rows[is_span_start]),
                "start": doc_offsets[is_span_start].astype(np.int32),
                "end": (doc_offsets[np.roll(is_span_start, -1)] + min_bytes).astype(
                    np.int32
                ),
            }
        )

    earliest = segments.groupBy("anchor", "bytes").agg(F.min(_place()).alias("place"))
    distinct_segments = stored(earliest.select("anchor", "bytes", "place.*"))
    n_buckets = distinct_segments.count() // BUCKET_STRETCHES + 1
    buckets = distinct_segments.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_buckets)))
    return buckets.applyInArrow(find_bucket_duplicates, _SPAN_SCHEMA)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `removed` array for each `doc`."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_no = F.count_if("opens").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run_no", run_no)
        .groupBy("doc", "run_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )
