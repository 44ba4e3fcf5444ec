"""Storage layout for all job data under a single root path."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.days import Day
from marketlake.schemas import COMPANY_DELTA, TableSpec
from marketlake.sources import files
from marketlake.sources.lake import Lake, Snapshots
from marketlake.sources.tables import Table, UpsertTable

HistoryProvider = Callable[[TableSpec], DataFrame | None]


class Warehouse:
    """The tables, lake and working directories under `root`, on any storage that Spark supports.

    `history` provides a table's initial rows, if any. They are read in place and never modified,
    so a job can be tested against production data without copying it.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: HistoryProvider | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lake = Lake(spark, f"{self.root}/lake")
        self.company_deltas = Snapshots(spark, f"{self.lake.root}/{COMPANY_DELTA.name}")
        self._tables = f"{self.root}/tables"
        self._history = history

    def exists(self) -> bool:
        return files.exists(self.spark, self._tables)

    def table(self, spec: TableSpec) -> Table:
        base = self._history(spec) if self._history else None
        return Table(self.spark, f"{self._tables}/{spec.name}", spec, base)

    def upsert_table(self, spec: TableSpec) -> UpsertTable:
        return UpsertTable(self.spark, f"{self._tables}/{spec.name}", spec)

    def read(self, spec: TableSpec, days: Sequence[Day] | None = None) -> DataFrame:
        return self.table(spec).read(days)

    def staged(self, spec: TableSpec) -> Snapshots:
        """Return per-run JSON Lines snapshots of the cleaned rows staged for a master table."""
        return Snapshots(self.spark, f"{self.root}/staged/{spec.name}", "json")

    def rejected(self, spec: TableSpec) -> Snapshots:
        """Return per-run snapshots of rows rejected by a master table or the company dimension."""
        return Snapshots(self.spark, f"{self.root}/rejected/{spec.name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored with its tables to keep them in sync."""
        return f"{self.root}/checkpoints/{stream_name}"
