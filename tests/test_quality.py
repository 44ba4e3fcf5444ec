from marketlake import schemas
from marketlake.quality import queries
from marketlake.quality.tables import build_constraint_checks, run_checks
from marketlake.sources.dataset import Dataset
from marketlake.sources.warehouse import Warehouse
from tests.awkward import LOOKUPS
from tests.builders import (
    candle,
    company,
    day,
    frame,
    listing,
    company_version,
    write_dataset,
)
from tests.compare import assert_same_rows, collect_rows


def test_valid_and_invalid_records_are_written_unchanged_to_separate_partitions(
    spark, tmp_path
):
    valid = company(1, "AAA", sic_sector=" ")
    invalid = company(2, "AAA", currency="\t")
    data_dir = write_dataset(
        tmp_path, {**LOOKUPS, schemas.COMPANY_FEED: [valid, invalid]}
    )
    violations_df = queries.check_company_feed(spark, data_dir, f"{data_dir}/checked")

    assert sorted(collect_rows(violations_df)) == [
        (2, "incomplete"),
        (2, "repeated_key"),
    ]
    for outcome, record in (("sound", valid), ("violating", invalid)):
        written_df = spark.read.parquet(f"{data_dir}/checked/outcome={outcome}").drop(
            "broken_rules"
        )
        assert collect_rows(written_df) == collect_rows(
            frame(schemas.COMPANY_FEED, [record])
        )


def test_check_constraints_reports_violating_rows_for_each_constraint_type(
    spark, tmp_path
):
    listings = [
        listing(1, "AAA"),
        listing(2, "AAA"),
        listing(3, "ELEVENCHARS", sic_id=None),
        listing(4, "BBB", company_name=None, industry_id=9),
    ]
    tables = {
        **LOOKUPS,
        schemas.COMPANIES: listings,
        schemas.DIM_COMPANIES: [company_version(1, "AAA"), company_version(1, "BBB")],
        schemas.FACT_CANDLES: [candle(7, 1), candle(8, 2)],
    }
    data_dir = write_dataset(tmp_path, tables)
    counts_df = queries.check_constraints(spark, data_dir, f"{data_dir}/found")

    assert_same_rows(
        collect_rows(spark.read.parquet(f"{data_dir}/found")),
        [
            ("exchanges", "link_to_regions", 2**40),
            ("companies", "unique_key", 1),
            ("companies", "unique_key", 2),
            ("companies", "max_length", 3),
            ("companies", "required", 4),
            ("companies", "link_to_industries", 4),
            *[("dim_companies", "primary_key", 1)] * 2,
            ("fact_candles", "link_to_dim_companies", 8),
        ],
    )
    assert {("companies", "unique_key", 4, 2), ("regions", "required", 1, 0)} < set(
        collect_rows(counts_df)
    )


def test_constraint_checks_scan_candles_at_most_four_times(spark, tmp_path):
    tables = {
        schemas.DIM_COMPANIES: [company_version(1, "AAA")],
        schemas.FACT_CANDLES: [candle(7, 1), candle(7, 2), candle(8, 1, volume=None)],
    }
    dataset = Dataset(spark, write_dataset(tmp_path, tables))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_history(spec):
        df = dataset.read(spec) if spec in tables else None
        return (
            df.mapInArrow(count_rows, df.schema) if spec is schemas.FACT_CANDLES else df
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), read_history)
    checks = build_constraint_checks(warehouse, [schemas.FACT_CANDLES])
    counts = collect_rows(run_checks(warehouse, checks, str(tmp_path / "found")))
    violation_counts = {rule: n for _, rule, _, n in counts if n}
    assert violation_counts == {
        "required": 1,
        "primary_key": 2,
        "link_to_dim_companies": 1,
    }
    assert rows_read.value <= 4 * 3


def test_distinguishes_stock_splits_from_other_price_jumps(spark, tmp_path):
    prices = [100.0, 49.0, 30.0, 91.0, 92.0, 150.0, 100.0, 8.0]
    candles = [
        candle(offset, 1, offset, open_price=x, close_price=x)
        for offset, x in enumerate(prices)
    ]
    candles += [candle(8, 1, 8, open_price=0.0), candle(9, 1, 9, open_price=-5.5)]
    candles += [candle(20, 2, 0, close_price=5.0), candle(21, 2, 2, open_price=10.0)]
    candles += [candle(22, 2, 9, close_price=9.0), candle(23, 2, 12, open_price=90.0)]
    versions = [company_version(1, "AAA"), company_version(2, "GAPS")]
    tables = {schemas.DIM_COMPANIES: versions, schemas.FACT_CANDLES: candles}
    assert sorted(
        collect_rows(queries.suspected_splits(spark, write_dataset(tmp_path, tables)))
    ) == [
        ("AAA", day(1), 100.0, 49.0, 2, 1),
        ("AAA", day(3), 30.0, 91.0, 1, 3),
        ("AAA", day(6), 150.0, 100.0, 3, 2),
        ("GAPS", day(12), 9.0, 90.0, 1, 10),
    ]
