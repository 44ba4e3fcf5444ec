from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.concurrency import run_concurrently
from marketlake.plans import provision
from marketlake.schemas import Field, TableSpec
from marketlake.sources import files, scratch
from marketlake.sources.dataset import Dataset
from marketlake.sources.tables import Table
from tests.builders import (
    arrow_table,
    candle,
    day,
    frame,
    make_df,
    company_version,
    write_dataset,
)
from tests.compare import collect_rows

NOTES_SPEC = TableSpec(
    "notes",
    (Field("note_id", "bigint"), Field("name", required=True), Field("day", "date")),
    key=("name",),
    id="note_id",
    dated_by="day",
)
SCORES_SPEC = TableSpec("scores", (Field("name"), Field("score", "int")), key=("name",))


def create_notes_df(**day_offsets):
    return make_df(
        "name string, day date",
        [(name, day(offset)) for name, offset in day_offsets.items()],
    )


def scores(revision, **scores_by_name):
    rows = [
        (name, score, revision, score is None) for name, score in scores_by_name.items()
    ]
    return make_df("name string, score int, revision long, is_deleted boolean", rows)


def read_ids_by_name(table) -> dict:
    return dict(collect_rows(table.read().select("name", "note_id")))


def test_insert_missing_preserves_existing_rows_and_ids(warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.insert_missing(create_notes_df(a=40))
    table.insert_missing(create_notes_df(b=0))
    table.insert_missing(create_notes_df(a=40, c=40), days=[day(40)])
    assert read_ids_by_name(table) == {"a": 1, "b": 2, "c": 3}


def test_read_by_day_prunes_month_partitions(warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(create_notes_df(a=0, b=1, c=40))
    filtered_df = table.read([day(1), day(400)])
    assert collect_rows(filtered_df.select("name")) == [("b",)]
    assert all("month=2025-03-01" in path for path in filtered_df.inputFiles())
    assert table.read([]).isEmpty()


def test_append_assigns_ids_from_high_water_mark_without_reading_other_partitions(
    warehouse,
):
    table = warehouse.table(NOTES_SPEC)
    table.append(create_notes_df(a=0, b=40))
    for path in Path(table.folder).rglob("*.parquet"):
        # Deliberately corrupted: reading any of the old files would fail.
        path.write_bytes(b"not Parquet")
    table.insert_missing(create_notes_df(c=80), days=[day(80)])
    assert collect_rows(table.read([day(80)]).select("note_id")) == [(3,)]


def test_ids_stay_unique_when_append_fails_before_updating_high_water_mark(
    warehouse, monkeypatch
):
    table = warehouse.table(NOTES_SPEC)
    original_write = Table._write
    table.append(create_notes_df(a=0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "_write",
            lambda *args, **kwargs: original_write(*args, **kwargs) or 1 / 0,
        )
        table.append(create_notes_df(b=0))
    table.append(create_notes_df(c=0))
    assert read_ids_by_name(table) == {"a": 1, "b": 2, "c": 3}


def test_soft_deleted_rows_are_hidden_and_reinserted_keys_get_new_ids(warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(create_notes_df(a=0, b=0))
    table.retire(table.read().filter("name = 'b'"))
    assert read_ids_by_name(table) == {"a": 1}
    table.insert_missing(create_notes_df(a=0, b=0))
    assert read_ids_by_name(table) == {"a": 1, "b": 3}

    table.retire(table.read().filter("name = 'b'"))
    table.drop_retired()
    assert warehouse.spark.read.parquet(table.folder).count() == 1
    table.append(create_notes_df(c=0))
    assert read_ids_by_name(table) == {"a": 1, "c": 4}


def test_compaction_skips_unchanged_partitions(warehouse):
    def add_day_column(df):
        offset = (F.ascii("name") - ord("a")) * 40
        return df.withColumn("day", F.date_add(F.lit(day(0)), offset))

    table = warehouse.upsert_table(
        SCORES_SPEC.extended(Field("day", "date"), dated_by="day")
    )
    table.upsert(add_day_column(scores(0, a=1, b=1, c=1)))
    original_files = table.read([day(0)]).inputFiles()
    table.upsert(add_day_column(scores(1, b=2, c=None)))
    for _ in range(2):
        table.compact()
        assert sorted(collect_rows(table.read().drop("day"))) == [("a", 1), ("b", 2)]
        assert table.read([day(0)]).inputFiles() == original_files


def test_append_ignores_uncommitted_output_from_crashed_job(warehouse):
    table = warehouse.table(SCORES_SPEC)
    task_dir = Path(
        table.folder, "_temporary", "0", "task_202503030000000001_0001_m_000000"
    )
    task_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table(SCORES_SPEC, [{"name": "a", "score": 1}]),
        task_dir / "part-0.parquet",
    )
    table.insert_missing(scores(0, a=1))
    assert collect_rows(table.read()) == [("a", 1)]


def test_failed_replace_leaves_table_unchanged(warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(create_notes_df(a=0))
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("name", F.raise_error("disk full")))
    assert read_ids_by_name(table) == {"a": 1}
    table.replace(table.read().withColumn("name", F.upper("name")))
    assert read_ids_by_name(table) == {"A": 1}


def test_replace_raises_on_missing_required_column(warehouse):
    with pytest.raises(ValueError, match="name"):
        warehouse.table(NOTES_SPEC).replace(create_notes_df(a=0).drop("name"))


def test_upserts_replace_and_delete_by_revision_and_survive_compaction(warehouse):
    table = warehouse.upsert_table(SCORES_SPEC)
    table.upsert(scores(0, a=1, b=1, c=1))
    table.upsert(scores(1, a=2, b=None))
    table.upsert(scores(2, a=3, d=3))
    table.upsert(scores(2, a=3, d=3))
    assert sorted(collect_rows(table.read(before=2))) == [("a", 2), ("c", 1)]
    assert sorted(collect_rows(table.read())) == [("a", 3), ("c", 1), ("d", 3)]
    table.compact()
    assert sorted(collect_rows(table.read())) == [("a", 3), ("c", 1), ("d", 3)]


@pytest.fixture
def history(spark, tmp_path):
    tables = {
        schemas.DIM_COMPANIES: [company_version(7, "AAA")],
        schemas.FACT_CANDLES: [
            candle(5, 7),
            candle(9, 7),
            candle(2, 7, batch_date=None),
        ],
    }
    return Dataset(spark, write_dataset(tmp_path / "extracts", tables))


def get_nonempty_table_counts(warehouse) -> dict:
    counts = dict(
        collect_rows(provision.row_counts(warehouse, schemas.ALL_TABLES.values()))
    )
    assert list(counts) == list(schemas.ALL_TABLES)
    return {name: n_rows for name, n_rows in counts.items() if n_rows}


def test_create_tables_is_idempotent_and_reset_empties_tables(
    spark, warehouse, history
):
    provision.create_tables(warehouse, history)
    warehouse.table(schemas.DIM_COMPANIES).append(
        frame(schemas.DIM_COMPANIES, [company_version(8, "B")])
    )
    provision.create_tables(warehouse, history)
    assert get_nonempty_table_counts(warehouse) == {
        "dim_time": 1,
        "dim_companies": 2,
        "fact_candles": 3,
    }
    preview_df = provision.preview(warehouse, schemas.FACT_CANDLES, 2)
    assert collect_rows(preview_df.select("candle_id", "time_id")) == [
        (2, None),
        (5, 20250303),
    ]

    old_table_dir = warehouse.table(schemas.FACT_CANDLES).folder
    provision.reset_tables(warehouse)
    assert get_nonempty_table_counts(warehouse) == {}
    assert spark.read.parquet(old_table_dir).count() == 3
    for spec in schemas.ALL_TABLES.values():
        parquet_df = spark.read.parquet(warehouse.table(spec).folder).drop("month")
        assert parquet_df.dtypes == warehouse.read(spec).dtypes


def test_sandbox_reads_source_data_without_modifying_it(history):
    sandbox = provision.create_sandbox(history)
    new_df = frame(schemas.DIM_COMPANIES, [company_version(0, "BBB")]).drop(
        "company_id"
    )
    sandbox.table(schemas.DIM_COMPANIES).append(new_df, order=["ticker"])
    assert sorted(
        collect_rows(sandbox.read(schemas.DIM_COMPANIES).select("company_id"))
    ) == [(7,), (8,)]
    assert history.read(schemas.DIM_COMPANIES).count() == 1


def test_held_writes_to_checkpoint_dir_and_cleans_up_on_exit(
    spark, tmp_path, monkeypatch
):
    conf = {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    with scratch.held(spark.range(3)) as df:
        assert df.count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))


def test_replace_materialized_deletes_previous_files(spark):
    first_df = scratch.materialize(spark.range(3))
    second_df = scratch.replace_materialized(first_df, first_df.filter("id > 0"))
    assert second_df.count() == 2
    assert not files.exists(spark, first_df.inputFiles()[0])


def test_scratch_scope_cleans_up_files_from_worker_threads(spark):
    with scratch.scratch_scope(spark):
        (df,) = run_concurrently(lambda: scratch.materialize(spark.range(3)))
        assert files.exists(spark, df.inputFiles()[0])
    assert not files.exists(spark, df.inputFiles()[0])
