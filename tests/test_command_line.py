"""End-to-end CLI tests, from two days of landing files to reports. Companies and news are synthetic."""

import json
import os

import pytest

from marketlake import schemas
from marketlake.catalog import QUERIES
from marketlake.cli import main
from marketlake.plans.candles import DAILY_CANDLES
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming.quotes import DAILY_ACTIVITY
from tests.builders import (
    at,
    day,
    frame,
    json_bar,
    json_item,
    listing,
    mention,
    to_epoch_ms,
    tag,
)
from tests.compare import assert_matches_sql, collect_rows


def json_market(region: str, exchanges: str, opens: str = "09:30") -> dict:
    trading_hours = {"local_open": opens, "local_close": "16:00"}
    return {"region": region, "primary_exchanges": exchanges, **trading_hours}


def json_company(ticker: str, name: str, **overrides) -> dict:
    industry_fields = {"sector": "Tech", "industry": "Software", "category": "Common"}
    sic_fields = {"sic": "1000", "sicSector": "Services", "sicIndustry": "Programs"}
    listing_fields = {
        "exchange": "NYSE",
        "currency": "USD",
        "location": "Lakeside; Northland",
    }
    return (
        {"ticker": ticker, "name": name, "isDelisted": False}
        | industry_fields
        | sic_fields
        | listing_fields
        | overrides
    )


SOLAR_INDUSTRY_FIELDS = {
    "sector": "Energy",
    "industry": "Solar",
    "sic": 2000,
    "sicSector": "Utilities",
}
MARKETS = [
    json_market("Northland", "NYSE, NASDAQ"),
    json_market("Southland", "SLX, NYSE"),
    json_market("Eastland", "ELX", opens=""),
]
DAILY_PAYLOADS = [
    {
        "markets": {"markets": MARKETS},
        "companies": [
            json_company("AAA", "Alder"),
            json_company("AAB", "Alder", exchange="NASDAQ", category="Preferred"),
            json_company("BBB", "Birch", location="Southland", **SOLAR_INDUSTRY_FIELDS),
            json_company("CCC", "Cedar", location=" \t"),
            json_company("EEE", "Elm", sic="1001"),
            json_company("FFF", "Fir", exchange="NASDAQ"),
            json_company("FFF", "Old Fir", exchange="NASDAQ", isDelisted=True),
        ],
        "bars": {
            "results": [
                json_bar("AAA"),
                json_bar("AAB", v=2.5, n=1, otc=True),
                json_bar("BBB", v=1.5e3, n=30),
                json_bar("FFF", n=None),
                json_bar("ZZZ"),
            ]
        },
        "news": [
            json_item(
                1,
                topics=[tag("Earnings"), tag(None)],
                ticker_sentiment=[mention("AAA")],
            ),
            json_item(2, time_published="20250302T234500", source_name="Post"),
        ],
    },
    {
        "markets": MARKETS,
        "companies": [
            json_company("AAA", "Alder Renamed"),
            json_company(
                "BBB",
                "Birch",
                isDelisted=True,
                location="Southland",
                **SOLAR_INDUSTRY_FIELDS,
            ),
        ],
        "bars": [
            json_bar("AAA", 1, v=3_000_000_000, n=20),
            json_bar("BBB", 1, v=399.7, n=4),
        ],
        "news": {
            "feed": [
                json_item(
                    3, 1, title="Story 1", topics=[tag("Earnings"), tag("Energy", 1.0)]
                ),
                json_item(4, 1, time_published="noon"),
            ]
        },
    },
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("two_days")
    root = str(base_dir / "warehouse")
    landing_dir = base_dir / "landing"

    def write_landing_file(feed: str, day_offset: int, payload) -> None:
        path = landing_dir / feed / f"{feed}_{day(day_offset):%Y_%m_%d}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(payload, indent=4))
        os.utime(path, (to_epoch_ms(at(day_offset + 1)) / 1000,) * 2)

    main(["init", root])
    for day_offset, payloads in enumerate(DAILY_PAYLOADS):
        for feed, payload in payloads.items():
            write_landing_file(feed, day_offset, payload)
        main(
            [
                "load-master-files",
                root,
                str(landing_dir),
                "--run-date",
                str(day(day_offset)),
            ]
        )
        main(["load-bar-files", root, str(landing_dir)])
        main(["load-news-files", root, str(landing_dir)])

    main(["load-bar-files", root, str(landing_dir)])
    write_landing_file("bars", 2, [])
    main(["load-bar-files", root, str(landing_dir)])
    return root


def test_loaded_warehouse_has_no_constraint_violations(spark, root, tmp_path):
    main(["query", "check_constraints", root, "--output", str(tmp_path / "checks")])
    checks = spark.read.parquet(str(tmp_path / "checks"))
    assert checks.filter("n_violations > 0").collect() == []
    assert dict(collect_rows(checks.select("table_name", "n_rows"))) == {
        "regions": 2,
        "exchanges": 3,
        "industries": 2,
        "sicindustries": 2,
        "companies": 6,
        "dim_time": 2,
        "dim_companies": 6,
        "fact_candles": 5,
        "dim_topics": 2,
        "dim_news": 3,
        "fact_news_topics": 3,
        "fact_news_companies": 1,
    }


def test_tables_and_queries_are_printed(root, capsys):
    main(["show-tables", root, "--rows", "1"])
    output = capsys.readouterr().out
    assert "Alder" in output and "Birch" not in output
    main(["list-queries"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_feed_commands_populate_target_tables(warehouse, awkward_dir, capsys):
    root = warehouse.root
    main(["init", root, "--history", awkward_dir])
    main(["merge-bars", root, awkward_dir, "--compact"])
    merged_df = warehouse.upsert_table(DAILY_CANDLES).read().drop("seq")
    assert_matches_sql(merged_df, QUERIES["merge_bar_corrections"], awkward_dir)

    main(["stream", "daily_activity", root, awkward_dir, "--max-files", "1"])
    activity_df = warehouse.upsert_table(DAILY_ACTIVITY).read()
    assert_matches_sql(activity_df, QUERIES["stream_daily_activity"], awkward_dir)

    main(["load-daily-feeds", root, awkward_dir, "--first-day", str(day(2))])
    load_summary = capsys.readouterr().out
    assert str(day(2)) in load_summary and str(day(1)) not in load_summary


def test_commands_import_extract_and_repair_history(spark, awkward_dir, tmp_path):
    root = str(tmp_path)
    main(["init", root, "--history", awkward_dir, "--with-news"])
    warehouse = Warehouse(spark, root)
    new_listing = frame(schemas.COMPANIES, [listing(2**50, "NEW", loaded_at=at(40))])
    warehouse.table(schemas.COMPANIES).append(new_listing)
    main(["extract-companies", root, "--run-date", str(day(40))])
    for command in ("load-company-delta", "repair-news", "drop-retired"):
        main([command, root])
    assert warehouse.read(schemas.DIM_COMPANIES).filter("ticker = 'NEW'").count() == 1
    assert {row[0] for row in collect_rows(warehouse.read(schemas.DIM_NEWS))} == {
        1,
        4,
        5,
        6,
    }
