"""Load `dim_companies` from the normalised master tables via daily deltas staged in the lake."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.functions.dates import timestamp_ntz_literal
from marketlake.operators.joins import lookup_join, null_safe_anti_join
from marketlake.operators.rules import filter_valid_rows, rejected, apply_rules
from marketlake.plans.load_report import LoadReport, build_load_report
from marketlake.schemas import (
    COMPANIES,
    COMPANY_DELTA,
    DIM_COMPANIES,
    EXCHANGES,
    INDUSTRIES,
    LISTING_KEY,
    MASTER_TABLES,
    REGIONS,
    SIC_INDUSTRIES,
    require_columns,
)
from marketlake.sources.database import Database
from marketlake.sources.warehouse import Warehouse

# The source of the master tables.
MasterSource = Warehouse | Database


def is_loaded_on(day: date) -> Column:
    """Check whether `loaded_at` falls on `day`, as a range to allow pushdown and index use."""
    loaded_at = F.col("loaded_at")
    return (loaded_at >= timestamp_ntz_literal(day)) & (
        loaded_at < timestamp_ntz_literal(day + timedelta(days=1))
    )


def join_lookup_names(listings_df: DataFrame, master: MasterSource) -> DataFrame:
    """Enrich listings with names from the lookup tables. Null or unmatched ids give null names."""
    for spec, columns in (
        (EXCHANGES, ["exchange_name", "region_id"]),
        (REGIONS, ["region_name"]),
        (INDUSTRIES, ["industry_name", "industry_sector"]),
        (SIC_INDUSTRIES, ["sic_industry", "sic_sector"]),
    ):
        lookup_df = master.read(spec).select(spec.id, *columns)
        listings_df = lookup_join(
            listings_df, lookup_df, [spec.id], spread_by="listing_id", how="left"
        )
    return listings_df


def extract_delta(
    warehouse: Warehouse,
    run_date: date,
    sql_file: str | None = None,
    master: MasterSource | None = None,
) -> DataFrame:
    """Write the listings loaded on `run_date` to the lake, overwriting any extract for that date.

    `sql_file` contains a Spark SQL query that overrides the built-in one. It references the master
    tables as `{companies}`, `{exchanges}` and so on, and the date as `:run_date`.
    """
    master = master or warehouse
    if sql_file:
        delta_df = _run_sql_file(sql_file, master, run_date)
    else:
        listings_df = join_lookup_names(
            master.read(COMPANIES).filter(is_loaded_on(run_date)), master
        )
        delta_df = listings_df.select(*COMPANY_DELTA.columns, "listing_id")
    return warehouse.company_deltas.write(run_date, delta_df)


def append_delta(warehouse: Warehouse, run_date: date | None = None) -> LoadReport:
    """Append a delta from the lake (the latest by default) to the dimension as new versions.

    New versions reuse the latest existing `loaded_at` for that date, if any. Resuming an
    interrupted run thus leaves a single timestamp, and a ticker's last appended version is current.
    """
    run_date = run_date or warehouse.company_deltas.newest_date()
    delta_df = warehouse.company_deltas.read(run_date)
    require_columns(delta_df, COMPANY_DELTA.columns)
    same_day_df = warehouse.read(DIM_COMPANIES).filter(is_loaded_on(run_date))
    loaded_at = same_day_df.agg(F.max("loaded_at")).first()[0] or run_date
    return append_versions(
        warehouse,
        delta_df.withColumn("loaded_at", timestamp_ntz_literal(loaded_at)),
        run_date,
    )


def append_versions(
    warehouse: Warehouse, versions_df: DataFrame, run_date: date
) -> LoadReport:
    """Append timestamped delta rows, skipping listings that already have a version that day."""
    table = warehouse.table(DIM_COMPANIES)
    required_cols = [field.name for field in COMPANY_DELTA.fields if field.required]
    validated_df = apply_rules(
        versions_df, {f"no_{name}": F.col(name).isNull() for name in required_cols}
    )

    def with_load_date(df: DataFrame) -> DataFrame:
        return df.withColumn("load_date", F.to_date("loaded_at"))

    join_key = [*LISTING_KEY, "load_date"]
    new_versions_df = null_safe_anti_join(
        with_load_date(filter_valid_rows(validated_df)),
        with_load_date(table.read()),
        join_key,
    )
    insertion_order = (
        ["listing_id"] if "listing_id" in versions_df.columns else LISTING_KEY
    )
    *_, report = run_concurrently(
        lambda: table.append(new_versions_df, order=["loaded_at", *insertion_order]),
        lambda: warehouse.rejected(DIM_COMPANIES).write(
            run_date, rejected(validated_df)
        ),
        lambda: build_load_report(DIM_COMPANIES.name, validated_df),
    )
    return report


def _run_sql_file(path: str, master: MasterSource, run_date: date) -> DataFrame:
    query = master.spark.read.text(path, wholetext=True).first()[0]
    tables = {spec.name: master.read(spec) for spec in MASTER_TABLES}
    return master.spark.sql(query, args={"run_date": run_date}, **tables)
