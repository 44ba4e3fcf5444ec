from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketlake.operators import joins
from marketlake.session import SETTINGS, build_session
from marketlake.sources.tables import Table
from marketlake.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a DST time zone, which must not affect results. Tasks retry once."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample extracts")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-data code paths on small inputs: no broadcasts, many tasks, salting, tiling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 1)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plain_session(spark):
    """Temporarily reset the library's runtime-modifiable settings to Spark's defaults."""
    saved_settings = {
        name: spark.conf.get(name) for name in SETTINGS if spark.conf.isModifiable(name)
    }
    for name in saved_settings:
        spark.conf.unset(name)
    yield spark
    for name, value in saved_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_in(monkeypatch):
    """`stop_in(name)` makes the next append to that table write a single row and then fail."""
    original_append = Table.append
    tables_to_fail = set()

    def failing_append(table, rows, order=()):
        if table.spec.name not in tables_to_fail:
            return original_append(table, rows, order)
        tables_to_fail.remove(table.spec.name)
        original_append(table, rows.orderBy(*order or table.spec.key).limit(1), order)
        raise InterruptedError(f"stopped in {table.spec.name}")

    monkeypatch.setattr(Table, "append", failing_append)
    return tables_to_fail.add
