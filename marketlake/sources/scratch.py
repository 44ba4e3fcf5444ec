"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized result survives executor loss, is computed once however often it is read, and has
a known size, which lets downstream joins decide reliably whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketlake.sources.files import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"marketlake-{uuid.uuid4().hex}"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's directory, which is deleted on application exit."""
    return f"{_scope_folder.get() or _run_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` eagerly and truncate the lineage. The result lasts until application exit."""
    path = new_scratch_path(rows.sparkSession)
    materialized_df = _write_and_read(rows, path, rows.sparkSession)
    _materialized[materialized_df] = path
    return materialized_df


def release(rows: DataFrame) -> None:
    """Delete the files backing a `materialize` result. It must not be read afterwards."""
    fs, hadoop_path = resolve_path(rows.sparkSession, _materialized.pop(rows))
    fs.delete(hadoop_path, True)


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` and release `previous_df`, so loops don't accumulate scratch files."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


@contextmanager
def held(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` only for the duration of the context, since a full batch can be large.

    `reader` is the session used to read the result back. It defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    with _temporary_folder(spark) as path:
        yield _write_and_read(rows, path, spark)


@contextmanager
def held_with_summary(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> Iterator[tuple[DataFrame, dict]]:
    """Like `held`, but also yield `aggregates`, collected as observed metrics during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    with held(observed_df) as materialized_df:
        yield materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all results materialized in the context on exit, so streams don't accumulate files."""
    with _temporary_folder(spark) as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def _run_folder(spark: SparkSession) -> str:
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/{_RUN_FOLDER}"
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return path


def _write_and_read(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()
