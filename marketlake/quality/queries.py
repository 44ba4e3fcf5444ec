"""Entry points that run each data quality check against a directory of extracts.

Checks that separate out invalid rows write to `output_dir`, which must not already exist. If it
is omitted, they write to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.domain.market_data import open_market_data
from marketlake.plans.provision import FULL_HISTORY, create_sandbox
from marketlake.quality import arrivals, feeds, splits, tables
from marketlake.sources.dataset import Dataset
from marketlake.sources.scratch import new_scratch_path
from marketlake.sources.warehouse import Warehouse


def check_company_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each company record's completeness, length, lookup and uniqueness violations."""
    inputs = (
        schemas.COMPANY_FEED,
        schemas.EXCHANGES,
        schemas.INDUSTRIES,
        schemas.SIC_INDUSTRIES,
    )
    checked = feeds.check_companies(*map(Dataset(spark, data_dir).read, inputs))
    return _write_and_count_violations(checked, output_dir).drop("n_faults")


def check_bar_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each bar's completeness, ticker lookup, uniqueness and value range violations."""
    data = Dataset(spark, data_dir)
    checked = feeds.check_bars(
        data.read(schemas.BAR_FEED), data.read(schemas.DIM_COMPANIES)
    )
    return _write_and_count_violations(checked, output_dir).drop("n_faults")


def check_news_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each news item's rule violations, with counts of invalid nested entries."""
    checked = feeds.check_news(Dataset(spark, data_dir).read(schemas.NEWS_FEED))
    return _write_and_count_violations(checked, output_dir)


def check_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the stored rows that violate each referential integrity and grain rule.

    `data_dir` may also be a warehouse root.
    """
    warehouse = _open_warehouse(spark, data_dir)
    checks = tables.build_consistency_checks(warehouse)
    return tables.run_checks(
        warehouse, checks, output_dir or new_scratch_path(spark)
    ).drop("table_name")


def check_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each declared table constraint.

    `data_dir` may also be a warehouse root.
    """
    warehouse = _open_warehouse(spark, data_dir)
    specs = [
        spec for spec in schemas.ALL_TABLES.values() if warehouse.table(spec).exists()
    ]
    checks = tables.build_constraint_checks(warehouse, specs)
    return tables.run_checks(warehouse, checks, output_dir or new_scratch_path(spark))


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag malformed, empty or superseded files, which never load as a folder's latest file."""
    return arrivals.audit_files(Dataset(spark, data_dir).read(schemas.LANDED_FILES))


def news_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the daily requests to refetch the news, flagging those that reach the page limit."""
    return arrivals.plan_request_windows(
        Dataset(spark, data_dir).read(schemas.NEWS_FEED)
    )


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers whose bars and news entries are rejected because no company matches."""
    inputs = (
        schemas.BAR_FEED,
        schemas.NEWS_FEED,
        schemas.DIM_COMPANIES,
        schemas.COMPANY_FEED,
    )
    return arrivals.unknown_tickers(*map(Dataset(spark, data_dir).read, inputs))


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading-day gaps in each ticker's candles, which indicate halts or missed loads.

    `data_dir` may also be a warehouse root.
    """
    data = open_market_data(spark, data_dir)
    return arrivals.find_missing_days(data.candles(), data.companies())


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overnight price changes that suggest a split of `old_shares` into `new_shares`.

    `data_dir` may also be a warehouse root.
    """
    return splits.find_splits(open_market_data(spark, data_dir).daily_bars())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars, articles and candles by the delay in days between event date and batch date."""
    inputs = (schemas.BAR_FEED, schemas.NEWS_FEED, schemas.FACT_CANDLES)
    return arrivals.count_arrival_delays(*map(Dataset(spark, data_dir).read, inputs))


def company_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed between consecutive monthly snapshots."""
    return arrivals.diff_snapshots(Dataset(spark, data_dir).read(schemas.COMPANY_FEED))


def _write_and_count_violations(
    checked: DataFrame, output_dir: str | None
) -> DataFrame:
    output_path = output_dir or new_scratch_path(checked.sparkSession)
    return feeds.count_violations(feeds.write_by_outcome(checked, output_path))


def _open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, folder)
    return (
        warehouse
        if warehouse.exists()
        else create_sandbox(Dataset(spark, folder), FULL_HISTORY)
    )
