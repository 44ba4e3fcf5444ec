"""Ragged array helpers: variable-length values stored as a flat NumPy array with offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. The inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(values: pa.Array, chunk_bytes: int = 4 << 20) -> Iterator[slice]:
    """Yield slices of consecutive rows of about `chunk_bytes` each, to bound memory usage."""
    _, offsets = flatten_binary_array(values)
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    return (
        slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(values)])
    )


def filter_list_values(lists: pa.ListArray, mask: pa.BooleanArray) -> pa.ListArray:
    """Filter lists of dictionary-encoded values by a `mask` over the dictionary, and decode them."""
    positions = np.flatnonzero(mask.take(lists.values.indices))
    values = lists.values.take(positions).dictionary_decode()
    return pa.ListArray.from_arrays(np.searchsorted(positions, lists.offsets), values)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` numbers that begin at `starts[i]` and advance by `step`."""
    output_offsets = np.cumsum(counts) - counts
    return (
        np.repeat(starts - output_offsets * step, counts)
        + np.arange(counts.sum()) * step
    )
