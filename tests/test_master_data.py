from datetime import datetime

import pytest

from marketlake import schemas
from marketlake.plans import company_dimension, master_data
from marketlake.plans.master_data import MasterLoad
from marketlake.schemas import COMPANIES, COMPANY_FEED, DIM_COMPANIES, MARKET_FEED
from tests.awkward import LOOKUPS
from tests.builders import (
    MONDAY,
    at,
    company,
    day,
    frame,
    listing,
    market,
    company_version,
)
from tests.compare import assert_same_rows, collect_rows


def append_tables(warehouse, tables):
    for spec, rows in tables.items():
        warehouse.table(spec).append(frame(spec, rows))


def snapshot_warehouse(warehouse) -> dict:
    specs = (*schemas.MASTER_TABLES, DIM_COMPANIES)
    return {spec.name: sorted(collect_rows(warehouse.read(spec))) for spec in specs}


def test_refresh_resumes_after_interruption_and_is_idempotent(warehouse, stop_in):
    markets_df = frame(
        MARKET_FEED, [market(1, "Northland", "NYSE, NLX"), market(2, "South", "NYSE")]
    )
    companies_df = frame(
        COMPANY_FEED, [company(1, "BBB"), company(2, "AAA"), company(3, "BBB")]
    )
    stop_in("companies")
    with pytest.raises(InterruptedError):
        master_data.refresh_master_data(warehouse, markets_df, companies_df, MONDAY)
    master_data.refresh_master_data(warehouse, markets_df, companies_df, MONDAY)

    versions_df = warehouse.read(DIM_COMPANIES).select(
        "company_id", "ticker", "region_name"
    )
    assert sorted(collect_rows(versions_df)) == [
        (1, "BBB", "Northland"),
        (2, "AAA", "Northland"),
    ]
    snapshot = snapshot_warehouse(warehouse)
    master_data.refresh_master_data(warehouse, markets_df, companies_df, MONDAY)
    assert snapshot_warehouse(warehouse) == snapshot


def test_listings_are_staged_and_timestamped_or_rejected_with_reason(warehouse):
    append_tables(warehouse, {**LOOKUPS, COMPANIES: [listing(2**35, "AAA")]})
    feed = [
        company(1, "AAA", company_name="Renamed"),
        company(2, "BBB"),
        company(3, "BBB"),
        company(4, "CCC", company_location=" \t"),
        company(5, "DDD", currency="EUR"),
        company(6, "ELEVENCHARS"),
        company(7, "FFF", exchange_name="NASDAQ"),
        company(8, "GGG", industry_name="Mining"),
        company(9, "HHH", sic="n/a"),
    ]
    report = MasterLoad(warehouse, MONDAY).load_companies(frame(COMPANY_FEED, feed))

    assert (report.n_kept, report.n_total) == (3, 9)
    assert_same_rows(
        collect_rows(
            warehouse.read(COMPANIES).select("listing_id", "company_name", "loaded_at")
        ),
        [(2**35, "AAA Inc", at(-30)), (2**35 + 1, "BBB Inc", at(0))],
    )
    assert sorted(
        collect_rows(warehouse.staged(COMPANIES).read(MONDAY).select("seq"))
    ) == [(1,), (2,)]
    rejected_df = (
        warehouse.rejected(COMPANIES).read(MONDAY).select("seq", "reject_reason")
    )
    assert dict(collect_rows(rejected_df)) == {
        4: "incomplete",
        5: "out_of_scope",
        6: "too_long",
        7: "unknown_exchange",
        8: "unknown_industry",
        9: "unknown_sic",
    }


def test_rejects_conflicting_sic_entries(warehouse):
    entries = [("1", "a"), ("01", "a"), ("2", "a"), ("2", "b"), ("1", "c"), ("x", "d")]
    feed = [
        company(n, "AAA", sic=sic, sic_industry=name)
        for n, (sic, name) in enumerate(entries)
    ]
    report = MasterLoad(warehouse, MONDAY).load_sic_industries(
        frame(COMPANY_FEED, feed)
    )
    industries_df = warehouse.read(schemas.SIC_INDUSTRIES).select(
        "sic_id", "sic_industry"
    )
    assert sorted(collect_rows(industries_df)) == [(1, "a"), (2, "b")]
    assert report.rejected == {"code_or_names_taken": 2, "bad_code": 1}


def test_delta_contains_only_merged_changes(warehouse):
    append_tables(
        warehouse, {**LOOKUPS, COMPANIES: [listing(1, "AAA"), listing(2, "BBB")]}
    )
    rows = [
        company(1, "AAA", company_name="Renamed"),
        company(2, "BBB"),
        company(3, "CCC"),
    ]
    master_data.merge_company_updates(warehouse, frame(COMPANY_FEED, rows), MONDAY)
    master_data.merge_company_updates(warehouse, frame(COMPANY_FEED, rows), day(1))

    delta_df = company_dimension.extract_delta(warehouse, MONDAY)
    assert collect_rows(delta_df.select("listing_id", "company_name")) == [
        (1, "Renamed")
    ]
    company_dimension.extract_delta(warehouse, day(1))
    next_delta_df = warehouse.company_deltas.read(
        warehouse.company_deltas.newest_date()
    )
    assert next_delta_df.isEmpty()
    assert next_delta_df.dtypes == delta_df.dtypes


def test_new_versions_reuse_load_timestamp_of_resumed_run(warehouse):
    load_ts = datetime(2025, 3, 3, 1, 5, 0, 219_941)
    listings = [
        listing(n, ticker, loaded_at=at(0)) for n, ticker in enumerate(["Z", "Y", "X"])
    ]
    listings.append(listing(9, "BARE", loaded_at=at(0), currency=None))
    append_tables(warehouse, {**LOOKUPS, COMPANIES: listings})
    append_tables(
        warehouse, {DIM_COMPANIES: [company_version(50, "Y", loaded_at=load_ts)]}
    )
    company_dimension.extract_delta(warehouse, MONDAY)
    report = company_dimension.append_delta(warehouse)

    versions_df = warehouse.read(DIM_COMPANIES).select(
        "company_id", "ticker", "loaded_at"
    )
    assert sorted(collect_rows(versions_df)) == [
        (50, "Y", load_ts),
        (51, "Z", load_ts),
        (52, "X", load_ts),
    ]
    assert report.rejected == {"no_currency": 1}


def test_sql_file_extract_requires_delta_columns(warehouse, tmp_path):
    append_tables(
        warehouse,
        {**LOOKUPS, COMPANIES: [listing(1, "AAA", loaded_at=at(0)), listing(2, "B")]},
    )
    sql_file = tmp_path / "extract.sql"
    sql_file.write_text(
        "SELECT c.*, e.exchange_name FROM {companies} c JOIN {exchanges} e USING (exchange_id)\n"
        "WHERE date(c.loaded_at) = :run_date"
    )
    delta_df = company_dimension.extract_delta(warehouse, MONDAY, str(sql_file))
    assert collect_rows(delta_df.select("ticker", "exchange_name")) == [("AAA", "NYSE")]
    with pytest.raises(
        ValueError, match="region_name, industry_name, industry_sector, sic_"
    ):
        company_dimension.append_delta(warehouse)
