"""Date-partitioned storage in which rewriting a date overwrites its partition."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.operators.days import Day
from marketlake.operators.joins import lookup_join
from marketlake.schemas import Field, TableSpec
from marketlake.sources import files
from marketlake.sources.payloads import Payload
from marketlake.sources.scratch import materialize
from marketlake.sources.tables import Table, make_append_writer, empty_frame

_PUBLICATION_FIELD = Field("publication", "bigint")

# Tombstones for publications (writes) of a file's records that a later one has superseded.
_REPLACED_FILES = TableSpec(
    "replaced",
    (Field("file_id", "bigint"), _PUBLICATION_FIELD, Field("batch_date", "date")),
    key=("file_id", "publication"),
    dated_by="batch_date",
)


class Snapshots:
    """Snapshots of a periodic job's output, partitioned by run date, as Parquet or JSON Lines."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def write(self, run_date: date, rows: DataFrame) -> DataFrame:
        """Overwrite the snapshot for `run_date` and read it back."""
        folder = self._folder(run_date)
        rows.write.mode("overwrite").format(self.file_format).save(folder)
        return self.spark.read.schema(rows.schema).format(self.file_format).load(folder)

    def read(self, run_date: date) -> DataFrame:
        """Read the snapshot for `run_date`, inferring the schema from its files."""
        return self.spark.read.format(self.file_format).load(self._folder(run_date))

    def newest_date(self) -> date:
        """Return the latest run date, using the partition listing so empty snapshots count."""
        run_dates = files.list_partition_values(self.spark, self.path, "run_date")
        if not run_dates:
            raise FileNotFoundError(f"No snapshot under {self.path}")
        return date.fromisoformat(max(run_dates))

    def _folder(self, run_date: date) -> str:
        return f"{self.path}/run_date={run_date}"


class Lake:
    """Records parsed from landed files: one Parquet dataset per feed, partitioned by batch date.

    Publishing individual files is append-only, so it cannot affect other files' records. Superseded
    records are tombstoned in the `replaced` log and filtered on read until the day is overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def log(self, feed: str, spec: TableSpec) -> Table:
        """Return a log table in which a feed's runs record ingested or unreadable input."""
        return Table(self.spark, f"{self.root}/logs/{feed}/{spec.name}", spec)

    def days(self, spec: TableSpec) -> list[str]:
        """List a feed's batch date partitions, including empty ones."""
        return files.list_partition_values(self.spark, self._folder(spec), "batch_date")

    def read(self, spec: TableSpec, days: Sequence[Day] | None = None) -> DataFrame:
        """Read a feed's records. If `days` is given, prune other partitions before file listing."""
        return self._current(spec, days).select(spec.columns)

    def replace_days(
        self, spec: TableSpec, rows: DataFrame, empty_days: Iterable[Day]
    ) -> None:
        """Overwrite the partitions in `rows`, and overwrite `empty_days` with schema-only files."""
        writer = (
            self._by_day(spec, rows).write.partitionBy("batch_date").mode("overwrite")
        )
        run_concurrently(
            lambda: writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._folder(spec)
            ),
            *(partial(self._write_empty_day, spec, day) for day in empty_days),
        )

    def replace_parts(
        self, payload: Payload, rows: DataFrame, keys: DataFrame, days: Sequence[str]
    ) -> DataFrame:
        """Replace the records in `days` that match `keys` with `rows`, and read them back.

        Files whose records are already in the lake, complete and unchanged, are skipped.
        """
        spec, keys = payload.spec, materialize(keys.distinct())

        def read_matching_records() -> DataFrame:
            current = self._current(spec, days)
            return lookup_join(
                current, keys, keys.columns, payload.position, "left_semi"
            )

        if set(days) & set(self.days(spec)):
            rows = self._changed(payload, rows, read_matching_records())
        make_append_writer(self._by_day(spec, rows)).partitionBy("batch_date").parquet(
            self._folder(spec)
        )
        missing_days = set(days) - set(self.days(spec))
        run_concurrently(
            *(partial(self._write_empty_day, spec, day) for day in missing_days)
        )
        return read_matching_records().select(spec.columns)

    def _changed(
        self, payload: Payload, rows: DataFrame, existing: DataFrame
    ) -> DataFrame:
        """Return `rows` from new or changed files and tombstone superseded `existing` records."""
        digest = F.bit_xor(F.xxhash64(payload.position, payload.fingerprint())).alias(
            "digest"
        )
        new = rows.groupBy("file_id", "batch_date").agg(
            digest, F.lit(True).alias("is_same")
        )
        old = existing.groupBy(_REPLACED_FILES.columns).agg(digest)
        compared = materialize(
            old.join(new, ["file_id", "batch_date", "digest"], "left")
        )
        superseded = compared.filter(F.isnull("is_same"))
        if not superseded.isEmpty():
            self.log(payload.feed, _REPLACED_FILES).append(superseded)
        unchanged = compared.filter("is_same").select("file_id")
        return lookup_join(rows, unchanged, ["file_id"], payload.position, "left_anti")

    def _current(self, spec: TableSpec, days: Sequence[Day] | None) -> DataFrame:
        storage_spec, days_to_read = spec.extended(_PUBLICATION_FIELD), set(
            self.days(spec)
        )
        if days is not None:
            days_to_read &= {str(day) for day in days}
        if not days_to_read:
            return empty_frame(self.spark, storage_spec)
        reader = self.spark.read.schema(storage_spec.ddl).option(
            "basePath", self._folder(spec)
        )
        partition_paths = [self._day_folder(spec, day) for day in sorted(days_to_read)]
        rows = reader.parquet(*partition_paths).fillna({_PUBLICATION_FIELD.name: 0})
        replaced = self.log(spec.name, _REPLACED_FILES)
        if not replaced.exists():
            return rows
        return lookup_join(
            rows, replaced.read(days), _REPLACED_FILES.key, spec.key[-1], "left_anti"
        )

    def _by_day(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        publication_id = F.lit(secrets.randbits(63)).cast(_PUBLICATION_FIELD.type)
        versioned_rows = spec.conform(rows).withColumn(
            _PUBLICATION_FIELD.name, publication_id
        )
        return versioned_rows.hint("rebalance", "batch_date")

    def _write_empty_day(self, spec: TableSpec, day: Day) -> None:
        empty_df = empty_frame(self.spark, spec).drop("batch_date")
        empty_df.write.mode("overwrite").parquet(self._day_folder(spec, day))

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def _day_folder(self, spec: TableSpec, day: Day) -> str:
        return f"{self._folder(spec)}/batch_date={day}"
