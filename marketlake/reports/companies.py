"""Reports on the company dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain.companies import get_current_versions, build_validity_periods


def count_by(companies: DataFrame, group_col: str | Column) -> DataFrame:
    """Count tickers by `group_col`, using only each ticker's current version."""
    return (
        get_current_versions(companies)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_companies"))
    )


def rank_by(companies: DataFrame, group_col: str | Column) -> DataFrame:
    """Count tickers by `group_col` and sort by descending count."""
    return count_by(companies, group_col).orderBy(F.desc("n_companies"))


def version_history(companies: DataFrame) -> DataFrame:
    """Return each ticker's validity periods, with the columns that most reports group by."""
    return build_validity_periods(companies).select(
        "ticker",
        "period_no",
        "company_id",
        "company_name",
        "is_delisted",
        "exchange_name",
        "industry_sector",
        "valid_from",
        "valid_to",
        "is_current",
        "n_versions",
    )
