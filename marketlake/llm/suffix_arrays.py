"""NumPy kernels for the tasks of `suffix_dedup`: minimizers and longest previous factors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketlake.llm.ragged import flatten_binary_array, concat_ranges

# Windows are hashed in blocks that fit in the CPU cache, regardless of text length.
BLOCK_WINDOWS = 1 << 15

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def anchored_runs(
    texts: pa.Array, window: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group each text's sliding windows into runs that share an anchor (minimizer).

    A window's anchor is the minimum hash of its substrings of length `anchor_bytes`. It depends
    only on the window's content, so identical windows have identical anchors. Yields arrays of each
    run's row index, anchor, start and end byte offsets, and whether the anchor recurs in the run.
    If it does not recur, the run's windows are all distinct.
    """
    data, offsets = flatten_binary_array(texts)
    max_run_length = window - anchor_bytes + 1
    text_bounds = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for base in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        block = data[base : base + BLOCK_WINDOWS + window - 1].astype(np.uint64)
        hashes = _sliding_reduce(block, anchor_bytes, _combine_hashes)
        anchors = _sliding_reduce(hashes, max_run_length, _combine_min)

        in_block = slice(*np.searchsorted(text_bounds, [base, base + len(anchors)]))
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        run_bounds = np.unique(
            np.concatenate(
                [[0, len(anchors)], anchor_changes, text_bounds[in_block] - base]
            )
        )
        # Cap the run length, because periodic text can keep the same anchor indefinitely.
        run_starts = concat_ranges(
            run_bounds[:-1], -(-np.diff(run_bounds) // max_run_length), max_run_length
        )
        starts = base + run_starts
        ends = base + np.append(run_starts[1:], len(anchors)) + window - 1

        ends_with_anchor = hashes[max_run_length - 1 :] == anchors
        ends_with_anchor[run_starts] = False
        anchor_recurs = np.logical_or.reduceat(ends_with_anchor, run_starts)

        rows = np.searchsorted(offsets, starts, side="right") - 1
        run_columns = (
            rows,
            anchors[run_starts].view(np.int64),
            starts - offsets[rows],
            ends - offsets[rows],
        )
        within_text = ends <= offsets[rows + 1]
        yield tuple(column[within_text] for column in (*run_columns, anchor_recurs))


def longest_previous_factors(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source of each position's longest match at an earlier position.

    `positions` must be ascending. Suffixes are sorted and compared on their first `depth` bytes. A
    suffix's best earlier match is then the nearest suffix on either side in sort order that has a
    smaller position (Crochemore and Ilie, 2008). Sources are returned as indexes into `positions`.
    """
    suffixes = sliding_window_view(data, depth)[positions]
    order = np.argsort(suffixes.view(f"S{depth}").ravel())
    lcp = _common_prefix_lengths(suffixes[order])

    left_sources, left_lengths = _nearest_smaller(order, np.append(0, lcp))
    right_sources, right_lengths = _nearest_smaller(
        order[::-1], np.append(0, lcp[::-1])
    )
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(left_lengths, right_lengths[::-1])
    sources[order] = np.where(
        left_lengths >= right_lengths[::-1], left_sources, right_sources[::-1]
    )
    return lengths, sources


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling each entry's span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    combined = left * np.uint64(pow(_GOLDEN_RATIO, span, 1 << 64))
    combined += right
    return combined


def _combine_min(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    return np.minimum(left, right)


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent rows."""
    mismatches = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    np.not_equal(rows[:-1], rows[1:], out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def _nearest_smaller(
    values: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's previous smaller value and the minimum `lcp` between the two.

    Uses vectorized pointer jumping. An entry's search stops early, with length 0, once no common
    prefix remains.
    """
    pointers = np.arange(len(values)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths)
    while len(active := active[values[pointers[active]] > values[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] > 0]
    return values[pointers], lengths
