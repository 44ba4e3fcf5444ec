"""Helpers for starting streaming queries and upserting their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.sources.scratch import scratch_scope
from marketlake.sources.tables import UpsertTable
from marketlake.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 50


def start(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and ID to `batch_handler`.

    If `every` sets a trigger interval, such as `"5 minutes"`, the query runs until stopped.
    Otherwise it processes the available data and terminates. After a restart, the last batch may
    be replayed with the same ID, so `batch_handler` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint(checkpoint_name))
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )


def upsert_batch(table: UpsertTable, batch_df: DataFrame, batch_id: int) -> None:
    """Idempotently upsert a micro-batch as one revision, compacting the table periodically."""
    if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
        table.compact(before=batch_id)
    table.upsert(batch_df.withColumn("revision", F.lit(batch_id)))
