"""Parquet tables that support restartable loads. Each table allows only one writer at a time."""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.days import Day, is_in_days, get_month_starts
from marketlake.operators.dedupe import last_per_key
from marketlake.operators.joins import disable_broadcast, union_all, null_safe_anti_join
from marketlake.operators.keys import with_new_ids
from marketlake.schemas import Field, TableSpec
from marketlake.sources import files

_MONTH_COLUMN = "month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPLETE_MARKER = "_COMPLETE"
_CLEARED_MARKER = "_CLEARED"
_HIGHEST_ID_FILE = "_HIGHEST_ID"
_TOMBSTONES_PATH = "_retired/ids"


def empty_frame(spark: SparkSession, spec: TableSpec) -> DataFrame:
    null_columns = [
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in spec.fields
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def make_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with a random application attempt id.

    With the default id, a job would commit a crashed job's task output as its own.
    """
    options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    return rows.write.options(**options).mode("append")


class Table:
    """A versioned Parquet table with a declared schema, partitioned by month if `dated_by` is set.

    Data is never overwritten or deleted. `append` adds files to the current version, `path/v<n>`;
    `retire` writes tombstones to that version; `replace` writes the next version, which becomes
    visible only once it is complete.

    `base` holds initial rows in the table's schema, which are read in place rather than copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._base = None if base is None else spec.conform(base)

    @property
    def folder(self) -> str:
        """The current version's directory, which any Parquet reader can open."""
        return self._folder(self._current_version())

    def exists(self) -> bool:
        return self._base is not None or files.exists(self.spark, self.folder)

    def read(self, days: Sequence[Day] | None = None) -> DataFrame:
        """Return a snapshot, optionally filtered to `days`. Later writes are not visible in it."""
        rows = self.read_months(None if days is None else get_month_starts(days))
        if files.exists(
            self.spark, tombstones_path := f"{self.folder}/{_TOMBSTONES_PATH}"
        ):
            tombstones = self.spark.read.schema(f"{self.spec.id} bigint").parquet(
                tombstones_path
            )
            rows = rows.join(tombstones, self.spec.id, "left_anti").select(
                self.spec.columns
            )
        return (
            rows if days is None else rows.filter(is_in_days(self.spec.dated_by, days))
        )

    def insert_missing(
        self,
        rows: DataFrame,
        days: Sequence[Day] | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Append the rows whose key is not in the table yet. `rows` must be unique by key.

        This also completes an interrupted append. `days` are the dates covered by `rows`; only
        those dates are checked for existing keys.
        """
        if self.exists():
            # Imported history has a null origin, which is the last key column.
            existing_df = self.read(days).dropna(subset=self.spec.key[-1])
            if self.spec.dated_by:
                existing_df = disable_broadcast(existing_df)
            rows = null_safe_anti_join(rows, existing_df, self.spec.key)
        self.append(rows, order)

    def append(self, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Append `rows`. If they lack ids, assign increasing ones sorted by `order`, or by key."""
        version_dir = self.folder
        if self.spec.id is None:
            return self._write(rows, version_dir)
        has_ids = self.spec.id in rows.columns
        max_id = None if has_ids else self._highest_id()
        # Invalidate the high-water mark while higher ids may be written.
        max_id_path = f"{version_dir}/{_HIGHEST_ID_FILE}"
        files.write_text(self.spark, max_id_path, "")
        if has_ids:
            return self._write(rows, version_dir)
        metrics = Observation()
        rows = with_new_ids(rows, self.spec.id, order or self.spec.key, max_id)
        self._write(
            rows.observe(metrics, F.max(self.spec.id).alias("id")),
            version_dir,
            is_sorted=True,
        )
        files.write_text(self.spark, max_id_path, f"{metrics.get['id'] or max_id}\n")

    def retire(self, rows: DataFrame) -> None:
        """Soft-delete `rows` by writing tombstones for their ids, without rewriting the table."""
        rows.select(self.spec.id).write.mode("append").parquet(
            f"{self.folder}/{_TOMBSTONES_PATH}"
        )

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with `rows`, which may derive from this table."""
        version_dir = self._folder(max(self._versions(), default=0) + 1)
        self._write(rows, version_dir)
        if self.spec.dated_by:
            self._keep_schema_if_empty(version_dir)
        files.touch(self.spark, f"{version_dir}/{_COMPLETE_MARKER}")

    def drop_retired(self) -> None:
        """Rewrite the table without its soft-deleted rows, if any. Their ids are not reused."""
        if files.exists(self.spark, f"{self.folder}/{_TOMBSTONES_PATH}"):
            max_id = self._highest_id()
            self.replace(self.read())
            files.write_text(
                self.spark, f"{self.folder}/{_HIGHEST_ID_FILE}", f"{max_id}\n"
            )

    def clear(self) -> None:
        self.replace(empty_frame(self.spark, self.spec))

    def months(self) -> set[str]:
        return self._months(self.folder)

    def read_months(self, months: set[str] | None) -> DataFrame:
        """Read the given month partitions, or all of them if None, including soft-deleted rows."""
        version = self._current_version()
        base = self._base if version == 0 else None
        return self._union([base, self._read_files(self._folder(version), months)])

    def _union(self, dfs: Iterable[DataFrame | None]) -> DataFrame:
        available_dfs = [df for df in dfs if df is not None]
        return union_all(available_dfs or [empty_frame(self.spark, self.spec)])

    def _read_files(
        self, version_dir: str, months: set[str] | None
    ) -> DataFrame | None:
        """Read a version's files, if any. `months` prunes partitions before file listing."""
        if months is None:
            paths = [version_dir] if files.exists(self.spark, version_dir) else []
        else:
            paths = [
                f"{version_dir}/{_MONTH_COLUMN}={month}"
                for month in months & self._months(version_dir)
            ]
        if not paths:
            return None
        return (
            self.spark.read.schema(self.spec.ddl)
            .parquet(*sorted(paths))
            .drop(_MONTH_COLUMN)
        )

    def _months(self, version_dir: str) -> set[str]:
        return set(files.list_partition_values(self.spark, version_dir, _MONTH_COLUMN))

    def _write(
        self, rows: DataFrame, version_dir: str, is_sorted: bool = False
    ) -> None:
        rows = self.spec.conform(rows)
        partition_columns = []
        if self.spec.dated_by:
            partition_columns = [_MONTH_COLUMN]
            rows = rows.withColumn(_MONTH_COLUMN, F.trunc(self.spec.dated_by, "month"))
            if not is_sorted:
                # Unlike a repartition, a rebalance splits a large month over many tasks.
                rows = rows.hint("rebalance", _MONTH_COLUMN)
            rows = rows.sortWithinPartitions(_MONTH_COLUMN, self.spec.dated_by)
        make_append_writer(rows).partitionBy(partition_columns).parquet(version_dir)

    def _keep_schema_if_empty(self, version_dir: str) -> None:
        """Write a placeholder partition to an empty version so other readers can infer the schema.

        A partitioned write with no rows produces no data files.
        """
        if not self._months(version_dir):
            empty_frame(self.spark, self.spec).write.parquet(
                f"{version_dir}/{_MONTH_COLUMN}=1970-01-01"
            )

    def _highest_id(self) -> int:
        """Return the id high-water mark. Scan the table only after an interruption or an import."""
        high_water_mark = files.read_text(
            self.spark, f"{self.folder}/{_HIGHEST_ID_FILE}"
        )
        if high_water_mark.endswith("\n"):
            return int(high_water_mark)
        if not self.exists():
            return 0
        return max(self.read_months(None).agg(F.max(self.spec.id)).first()[0] or 0, 0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version}"

    def _versions(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)]

    def _current_version(self) -> int:
        for version in sorted(self._versions(), reverse=True):
            if files.exists(self.spark, f"{self._folder(version)}/{_COMPLETE_MARKER}"):
                return version
        return 0


class _MonthlyTable(Table):
    """A month-partitioned table in which a new version replaces only the partitions it contains."""

    def read_months(self, months: set[str] | None) -> DataFrame:
        dfs, seen_months = [], set()
        for version_dir in map(self._folder, sorted(self._versions(), reverse=True)):
            has_all_months = months is not None and months <= seen_months
            if has_all_months or files.exists(
                self.spark, f"{version_dir}/{_CLEARED_MARKER}"
            ):
                break
            if files.exists(self.spark, f"{version_dir}/{_COMPLETE_MARKER}"):
                unseen_months = self._months(version_dir) - seen_months
                dfs.append(
                    self._read_files(
                        version_dir,
                        unseen_months if months is None else unseen_months & months,
                    )
                )
                seen_months |= unseen_months
        return self._union(dfs)

    def clear(self) -> None:
        super().clear()
        files.touch(self.spark, f"{self.folder}/{_CLEARED_MARKER}")

    def _keep_schema_if_empty(self, version_dir: str) -> None:
        """Skip the placeholder, since an empty version must not replace any partition."""


class UpsertTable:
    """A merge-on-read table with one row per key, which supports upserts without a rewrite.

    The first write creates the base table. Later writes are appended to a change log, and reads
    take the highest `revision` per key, so writes are incremental and idempotent. A row whose
    `is_deleted` is true is a tombstone for its key.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spec = spec
        storage_spec = spec.extended(
            Field("revision", "bigint"), Field("is_deleted", "boolean")
        )
        self._body = (_MonthlyTable if spec.dated_by else Table)(
            spark, f"{path}/body", storage_spec
        )
        self._changes = Table(spark, f"{path}/changes", storage_spec)

    def exists(self) -> bool:
        return self._body.exists()

    def read(
        self, days: Sequence[Day] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were prior to revision `before`."""
        rows = self._merged(lambda table: table.read(days), before)
        return rows.filter(~F.col("is_deleted").eqNullSafe(True)).select(
            self.spec.columns
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`. Each needs a unique key and a `revision` no lower than the stored one."""
        if self.exists():
            self._changes.append(rows)
        else:
            self._body.replace(rows)

    def compact(self, before: int | None = None) -> None:
        """Merge the change log into the base table to keep reads cheap.

        Revisions at or after `before` are discarded. In a partitioned table, only months with
        changes are read and rewritten. The latest tombstones are written with them, so that a
        month whose rows were all deleted is replaced too.
        """
        months = self._changes.months() if self.spec.dated_by else None
        self._body.replace(
            self._merged(lambda table: table.read_months(months), before)
        )
        self._changes.clear()

    def clear(self) -> None:
        """Remove all rows, regardless of revision."""
        self._changes.clear()
        self._body.clear()

    def _merged(
        self, read_table: Callable[[Table], DataFrame], before: int | None
    ) -> DataFrame:
        is_visible = F.lit(True) if before is None else F.col("revision") < before
        rows = read_table(self._body).filter(
            is_visible & ~F.col("is_deleted").eqNullSafe(True)
        )
        if self._changes.exists():
            changes = read_table(self._changes).filter(is_visible)
            latest_changes = last_per_key(changes, self.spec.key, ["revision"])
            rows = null_safe_anti_join(rows, changes, self.spec.key).unionByName(
                latest_changes
            )
        return rows
