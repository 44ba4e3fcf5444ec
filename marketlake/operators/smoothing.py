"""Exponential smoothing, a recurrence that window functions can't express."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def apply_exponential_smoothing(
    df: DataFrame, key: str, order: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Exponentially smooth each column in `alphas` per key. Keys and values must be non-null.

    Each series starts at its first value and is updated using the column's smoothing factor. The
    update is vectorised across all series in an Arrow batch. A task holds at most one batch in
    memory, plus any series that spans the batch boundary.
    """

    def smooth_table(table: pa.Table, starts: np.ndarray) -> list[pa.RecordBatch]:
        values = np.column_stack([table[name].to_numpy() for name in alphas])
        alpha = np.array(list(alphas.values()))
        idx = starts
        ends = np.append(starts[1:], len(table))
        while (has_next := idx + 1 < ends).any():
            idx, ends = idx[has_next] + 1, ends[has_next]
            values[idx] = values[idx - 1] + alpha * (values[idx] - values[idx - 1])
        columns = dict(zip(table.column_names, table.columns)) | dict(
            zip(alphas, values.T)
        )
        return pa.table(columns, table.schema).drop_columns("_is_first").to_batches()

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered_batches, batch])
            starts = np.flatnonzero(table["_is_first"].to_numpy())
            if len(starts) > 1:
                yield from smooth_table(table[: starts[-1]], starts[:-1])
            buffered_batches = table[starts[-1] :].to_batches()
        if buffered_batches:
            yield from smooth_table(
                pa.Table.from_batches(buffered_batches), np.array([0])
            )

    # Unlike `repartition`, a window reuses an existing shuffle on the key at any partition count.
    is_first = F.row_number().over(Window.partitionBy(key).orderBy(order)) == 1
    sorted_df = df.withColumn("_is_first", is_first).sortWithinPartitions(key, order)
    return sorted_df.mapInArrow(smooth_batches, df.schema)
