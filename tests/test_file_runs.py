"""Repeated runs against real directories, simulating a scheduler. Corrupt files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlake import cli, schemas
from marketlake.plans import file_runs, ingest
from marketlake.schemas import (
    DIM_COMPANIES,
    DIM_NEWS,
    FACT_CANDLES,
    FACT_NEWS_COMPANIES,
)
from marketlake.sources.payloads import BARS, NEWS
from tests.builders import (
    at,
    day,
    frame,
    json_bar,
    json_item,
    write_landing_file,
    mention,
    tag,
    company_version,
)
from tests.compare import collect_rows


@pytest.fixture
def warehouse(warehouse, plain_session):
    versions = [company_version(1, "AAA"), company_version(2, "BBB")]
    warehouse.table(DIM_COMPANIES).append(frame(DIM_COMPANIES, versions))
    return warehouse


def stored(warehouse, spec, *columns) -> list[tuple]:
    return sorted(collect_rows(warehouse.read(spec).select(*columns)))


def story(number: int, **changes) -> dict:
    return (
        json_item(number, topics=[tag("Oil")], ticker_sentiment=[mention("AAA")])
        | changes
    )


def test_bar_file_reload_is_idempotent_and_replaces_changed_rows(warehouse, tmp_path):
    def write_and_load(body, modified_at):
        root = write_landing_file(
            tmp_path, "bars/bars_2025_03_03.json", body, modified_at
        )
        file_runs.run_bar_files(warehouse, root)
        return stored(warehouse, FACT_CANDLES, "candle_id", "company_id", "volume")

    bars = [json_bar("AAA"), json_bar("AAA"), json_bar("BBB")]
    initial_rows = write_and_load(bars, at(1))
    assert initial_rows == [(1, 1, 100), (2, 1, 100), (3, 2, 100)]
    assert write_and_load({"request": "again", "results": bars}, at(2)) == initial_rows
    assert write_and_load([bars[0], json_bar("AAA", v=5)], at(3)) == [
        (1, 1, 100),
        (4, 1, 5),
    ]
    assert sorted(collect_rows(warehouse.lake.read(BARS.spec).select("volume"))) == [
        (5,),
        (100,),
    ]


def test_extended_then_replaced_news_page_does_not_duplicate_articles(
    warehouse, tmp_path
):
    def write_and_load(modified_at, **pages):
        for page, numbers in pages.items():
            write_landing_file(
                tmp_path,
                f"news/news_2025_03_03_{page}.json",
                list(map(story, numbers)),
                modified_at,
            )
        file_runs.run_news_files(warehouse, str(tmp_path), page_limit=4)
        articles = stored(warehouse, DIM_NEWS, "title", "news_id")
        for fact in schemas.NEWS_FACTS:
            assert stored(warehouse, fact, "news_id") == sorted(
                row[1:] for row in articles
            )
        return articles

    initial_rows = write_and_load(at(1), p1=[1, 2])
    assert write_and_load(at(2), p1=[1, 2, 3]) == [*initial_rows, ("Story 3", 3)]
    titles = [
        title
        for title, _ in write_and_load(at(3), p1=[1, 2, 3, 4], p2=[1, 2, 3], p3=[4, 5])
    ]
    assert titles == [f"Story {number}" for number in range(1, 6)]


def test_loads_folders_with_special_characters_and_logs_hidden_files(
    warehouse, tmp_path, caplog
):
    root = tmp_path / "landing{1}"
    for volume, folder in enumerate(
        ["desk[1]", "_desk", "a/_b/_c", "*", "_temporary", "desk1"]
    ):
        write_landing_file(
            root, f"bars/{folder}/bars_2025_03_03.json", [json_bar("AAA", v=volume)]
        )
    write_landing_file(root, "bars/a/_bars_2025_03_03.json", [json_bar("AAA")])
    file_runs.run_bar_files(warehouse, str(root))
    assert stored(warehouse, FACT_CANDLES, "volume") == [(0,), (1,), (2,), (3,), (5,)]
    assert "_bars_2025_03_03.json is not read" in caplog.text
    assert "_temporary is not read" in caplog.text


def test_lake_load_backfills_older_bar_files_exactly_once(warehouse, tmp_path):
    for offset in range(3):
        write_landing_file(
            tmp_path,
            f"bars/bars_2025_03_0{3 + offset}.json",
            [json_bar("AAA", offset)] * 2,
            at(offset + 1),
        )
    cli.main(["load-bar-files", warehouse.root, str(tmp_path)])
    cli.main(["ingest-files", warehouse.root, str(tmp_path), "bars"])

    def load(*options):
        cli.main(["load-lake", warehouse.root, warehouse.lake.root, *options])
        return [
            (batch_date - day(0)).days
            for (batch_date,) in stored(warehouse, FACT_CANDLES, "batch_date")
        ]

    assert load("--last-day", "2025-03-02") == [2, 2]
    assert load("--first-day", "2025-03-04") == [1, 1, 2, 2]
    assert load() == [0, 0, 1, 1, 2, 2]


def test_lake_load_preserves_half_day_pages_selected_by_daily_run(warehouse, tmp_path):
    for page, numbers in {1: [1, 2], 2: [1, 2], 3: [3]}.items():
        write_landing_file(
            tmp_path, f"news/news_2025_03_03_p{page}.json", list(map(story, numbers))
        )
    file_runs.run_news_files(warehouse, str(tmp_path), page_limit=2)
    articles = stored(warehouse, DIM_NEWS, "title", "news_id")
    file_runs.load_lake(warehouse, warehouse.lake, page_limit=2)
    assert stored(warehouse, DIM_NEWS, "title", "news_id") == articles
    assert len(articles) == 3


def test_imports_and_loads_lake_with_provider_schema(spark, warehouse, tmp_path):
    source = tmp_path / "existing"
    tables = {
        "daily_ohlcs/ohlc_2025_03_03": [
            json_bar("AAA", otc=True),
            json_bar("AAA", otc=None),
        ],
        "daily_ohlcs/2025_03_04/part": [
            json_bar("BBB", 1, n=7.0),
            json_bar("BBB", 1, n=0.5),
        ],
        "daily_ohlcs/ohlc_2025_03_05": [],
        "daily_news/news_2025_03_03": [story(1), story(2, topics=None)],
    }
    for name, rows in tables.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows), source / f"{name}.parquet")
    (source / "daily_ohlcs/ohlc_2025_03_06.parquet").write_text("PAR1 cut off")

    for _ in range(2):
        cli.main(["import-lake", str(source), warehouse.lake.root])
    file_runs.load_lake(warehouse, warehouse.lake, page_limit=2)

    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert warehouse.lake.days(BARS.spec) == [str(day(offset)) for offset in range(3)]
    assert warehouse.lake.read(BARS.spec).count() == 4
    unreadable_df = ingest.get_unreadable_files(warehouse.lake, "bars")
    assert collect_rows(unreadable_df.select("batch_date")) == [(day(3),)]
    candles = stored(
        warehouse, FACT_CANDLES, "batch_date", "company_id", "n_trades", "is_otc"
    )
    assert candles == [
        (day(0), 1, 10, False),
        (day(0), 1, 10, True),
        (day(1), 2, 7, False),
    ]
    assert (
        collect_rows(warehouse.lake.read(NEWS.spec).select("source_name"))
        == [("Wire",)] * 2
    )
    assert [warehouse.read(fact).count() for fact in schemas.NEWS_FACTS] == [1, 2]


def test_fully_imports_provider_file_exceeding_binary_file_limit(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "existing/bars [a+b]"
    row_indices = range(5000)
    folder.mkdir(parents=True)
    columns = {
        "T": pa.array([f"A{i}" for i in row_indices]).dictionary_encode(),
        "t": pa.array(row_indices, pa.uint64()),
        "o": pa.array([-1.5] * 5000).cast(pa.float16()),
        "n": pa.array(row_indices, pa.timestamp("ns")),
        "otc": pa.nulls(5000),
    }
    valid_path = folder / "ohlc_2025_03_03.parquet"
    pq.write_table(pa.table(columns), valid_path, row_group_size=500)
    # Deliberately corrupt the last row group while leaving the footer intact.
    corrupt_bytes = bytearray(valid_path.read_bytes())
    page_offset = pq.read_metadata(valid_path).row_group(9).column(0).data_page_offset
    corrupt_bytes[page_offset : page_offset + 50] = b"\xff" * 50
    (folder / "ohlc_2025_03_04.parquet").write_bytes(corrupt_bytes)

    size_limit_keys = [
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    ]
    try:
        for key in size_limit_keys:
            spark.conf.set(key, len(corrupt_bytes) // 4)
        ingest.import_provider_lake(warehouse.lake, str(folder.parent))
    finally:
        for key in size_limit_keys:
            spark.conf.unset(key)

    bars_df = warehouse.lake.read(BARS.spec)
    bars_df = bars_df.select(
        "item_no", "ticker", "epoch_ms", "open_price", "n_trades", "is_otc"
    )
    assert sorted(collect_rows(bars_df)) == [
        (i, f"A{i}", i, -1.5, None, None) for i in row_indices
    ]
    unreadable_df = ingest.get_unreadable_files(warehouse.lake, "bars")
    assert collect_rows(unreadable_df.select("batch_date")) == [(day(1),)]
