"""Tests for parsing, selecting and publishing landed files. Corrupt files are synthetic."""

import json
from pathlib import Path

import pytest

from marketlake.plans import ingest
from marketlake.schemas import LANDED_FILES
from marketlake.sources.payloads import (
    BARS,
    COMPANIES,
    NEWS,
    select_files,
    parse_files,
    select_records,
)
from tests.builders import (
    at,
    day,
    frame,
    json_bar,
    json_item,
    write_landing_file,
    landed_file,
)
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("plain_session")


def files(*rows):
    return frame(LANDED_FILES, rows)


def parse(payload, body, *columns):
    records_df = select_records(
        parse_files(files(landed_file(1, payload.feed, body)), payload)
    )
    return collect_rows(records_df.orderBy("item_no").select(*columns))


def test_only_invalid_fields_become_null_and_keys_are_case_sensitive():
    body = """{"results": [
        {"T": "AAA", "t": "17", "v": 1.5e3, "V": 1, "c": "n/a", "n": 2.5, "otc": true},
        {"t": 9007199254740993, "T": ["AAA"], "v": "NaN", "c": "2.5", "n": 1e2, "otc": 1},
        null, 3, "{\\"T\\": \\"AAA\\"}", []
    ]}"""
    bars = parse(
        BARS, body, "ticker", "epoch_ms", "volume", "close_price", "n_trades", "is_otc"
    )
    assert bars == [
        ("AAA", 17, 1500.0, None, None, True),
        (None, 9007199254740993, None, 2.5, 100, None),
        *[(None,) * 6] * 4,
    ]


def test_duplicate_keys_huge_numbers_and_deep_nesting_do_not_affect_other_fields():
    nested_json = '[{"x": ' * 50_000 + '"]"' + "}]" * 50_000
    body = f"""[
        {{"T": "A", "x": 1, "x": 2, "c": 1, "c": 2}},
        {{"T": "B", "v": {"9" * 5_000}, "c": 3}},
        {{"T": "C", "v": {nested_json}, "c": 4}},
        {{"T": "\\ud800", "v": 5}}
    ]"""
    bars = parse(BARS, body, "ticker", "volume", "close_price")
    assert bars == [
        ("A", None, 2.0),
        ("B", None, 3.0),
        ("C", None, 4.0),
        ("\ufffd", 5.0, None),
    ]


def test_text_is_unescaped_and_otherwise_unchanged():
    body = '[{"name": " Soci\\u00e9t\\u00e9\\t", "sic": 2900, "ticker": "[A]", "location": ""}]'
    fields = parse(COMPANIES, body, "company_name", "sic", "ticker", "company_location")
    assert fields == [(" Société\t", "2900", "[A]", "")]


def test_arrays_preserve_order_and_nulls():
    topics = [
        {"topic": "b", "relevance_score": "0,5"},
        None,
        {"relevance_score": 1, "x": 2},
        7,
    ]
    body = [
        {"topics": topics, "authors": ["z", None, "a"]},
        {"topics": [], "authors": "z"},
        {},
    ]
    expected_topics = [
        {"topic": "b", "relevance_score": None},
        None,
        {"topic": None, "relevance_score": 1},
    ]
    assert parse(NEWS, body, "topics", "authors") == [
        ([*expected_topics, None], ["z", None, "a"]),
        ([], None),
        (None, None),
    ]


def test_distinguishes_empty_batches_from_unreadable_files():
    cases = {
        "[]": ("empty", 0),
        '{"status": "OK"}': ("no_array", 0),
        '{"results": null}': ("no_array", 0),
        ' {"results": [null]}\n': ("ok", 1),
        '{"results": "none"}': ("no_array", None),
        "null": ("no_array", None),
        '{"results": [1], "other": [], "results": [1, 2]}': ("ok", 2),
        **dict.fromkeys(
            ['[{}], "end of document"', "[1,]", "[NaN]", "{1: []}"], ("corrupt", None)
        ),
        **dict.fromkeys(
            ["", "[{}", "[{}] x", "[{}][{}]", "[1]]", "1,2", "<p>"], ("corrupt", None)
        ),
    }
    parsed_df = parse_files(
        files(*(landed_file(n, "bars", body) for n, body in enumerate(cases))), BARS
    )
    status_df = select_files(parsed_df).orderBy("file_id").select("status", "n_records")
    assert collect_rows(status_df) == list(cases.values())


def read_tickers(lake) -> list[str]:
    return sorted(
        ticker for (ticker,) in collect_rows(lake.read(BARS.spec).select("ticker"))
    )


def test_reingest_overwrites_date_partitions_even_with_empty_batch(spark, warehouse):
    lake = warehouse.lake
    initial_files = [
        landed_file(n, "bars", [json_bar(f"OLD{n}")], on=n) for n in range(4)
    ]
    ingest.ingest_files(lake, files(*initial_files), BARS)
    updated_files = [
        landed_file(5, "bars", [json_bar("NEW")]),
        landed_file(6, "bars", [], on=1),
    ]
    ingest.ingest_files(
        lake, files(*updated_files, landed_file(7, "bars", "[", on=2)), BARS
    )

    assert read_tickers(lake) == ["NEW", "OLD2", "OLD3"]
    assert collect_rows(
        ingest.get_unreadable_files(lake, "bars").select("file_id")
    ) == [(7,)]
    assert (
        "is_otc" in spark.read.parquet(f"{lake.root}/bars/batch_date={day(1)}").columns
    )


def test_republishing_file_preserves_other_files_in_partition(warehouse):
    lake = warehouse.lake
    other_file = landed_file(2, "bars", [json_bar("OTHER")], folder="bars/other")
    ingest.publish_newest(
        lake, files(landed_file(1, "bars", [json_bar("OLD")] * 2), other_file), BARS
    )
    published = ingest.publish_newest(
        lake, files(landed_file(1, "bars", [json_bar("NEW")])), BARS
    )
    assert collect_rows(published.records.select("ticker")) == [("NEW",)]
    assert read_tickers(lake) == ["NEW", "OTHER"]


def test_publishing_does_not_rewrite_existing_parquet_files(warehouse):
    def list_parquet_paths() -> set:
        return set(Path(warehouse.lake.root, "bars").rglob("*.parquet"))

    initial_file = landed_file(1, "bars", [json_bar("AAA")])
    ingest.publish_newest(warehouse.lake, files(initial_file), BARS)
    initial_paths = list_parquet_paths()
    ingest.publish_newest(warehouse.lake, files(initial_file), BARS)
    assert list_parquet_paths() == initial_paths
    other_file = landed_file(2, "bars", [json_bar("BBB")], folder="bars/other")
    ingest.publish_newest(
        warehouse.lake, files(landed_file(1, "bars", []), other_file), BARS
    )
    assert list_parquet_paths() > initial_paths
    assert read_tickers(warehouse.lake) == ["BBB"]


def test_does_not_fall_back_to_older_file_and_reports_idle_folders(warehouse):
    report_df = ingest.publish_all_newest(
        warehouse.lake,
        files(
            landed_file(1, "bars", [json_bar("OLD")]),
            landed_file(2, "bars", "<html>", on=1),
            landed_file(3, "news", [json_item(1)], file_name="news.json.tmp"),
        ),
    )
    assert_same_rows(
        collect_rows(report_df.select("folder", "file_id", "n_records")),
        [("bars/desk", 2, None), ("news/desk", None, None)],
    )
    assert read_tickers(warehouse.lake) == []


def test_corrected_file_is_published_and_no_longer_listed_as_unreadable(warehouse):
    ingest.publish_newest(warehouse.lake, files(landed_file(1, "bars", "[")), BARS)
    corrected_df = files(landed_file(1, "bars", [json_bar("AAA")], modified_at=at(5)))
    assert collect_rows(
        ingest.publish_all_newest(warehouse.lake, corrected_df).select("n_records")
    ) == [(1,)]
    assert ingest.get_unreadable_files(warehouse.lake, "bars").isEmpty()


def test_missing_news_array_is_an_error_not_an_empty_batch(warehouse, caplog):
    ingest.publish_news_days(
        warehouse.lake, files(landed_file(1, "news", {"notice": "slow down"}))
    )
    assert warehouse.lake.days(NEWS.spec) == []
    assert ingest.get_unreadable_files(warehouse.lake, "news").count() == 1
    assert "1 news files are unreadable" in caplog.text


@pytest.fixture
def landing_root(tmp_path):
    for name, body, modified_at in [
        ("news/desk one/news_2025_03_03_p2.json", json.dumps([{"title": "é"}]), at(2)),
        ("news/desk one/news_2025_03_04.json", "", at(2)),
        ("news/desk one/news_2025_03_05.json.tmp", "[", at(3)),
        ("news/undated.json", "[]", at(6, 2, 30)),
    ]:
        write_landing_file(tmp_path, name, body, modified_at)
    return str(tmp_path)
