"""Validation rules for loading the market and company feeds into the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain.feeds import blanks_to_null
from marketlake.functions.dates import is_clock_time
from marketlake.functions.numbers import sic_code
from marketlake.operators.rules import Rules, any_exceeds_length, any_null
from marketlake.schemas import COMPANIES, EXCHANGES, MAX_TEXT_LENGTH, REGIONS

# The warehouse only tracks listings on these exchanges and in this currency.
EXCHANGES_IN_SCOPE = ("NYSE", "NASDAQ")
CURRENCY_IN_SCOPE = "USD"

REGION_FIELDS = ("region_name", "local_open", "local_close")
INDUSTRY_FIELDS = ("industry_name", "industry_sector")
SIC_FIELDS = ("sic", "sic_industry", "sic_sector")
LISTING_FIELDS = (
    "company_name",
    "ticker",
    "exchange_name",
    "is_delisted",
    "category",
    *INDUSTRY_FIELDS,
    "sic",
    "currency",
    "company_location",
)


def clean_companies(feed: DataFrame) -> DataFrame:
    """Replace blank or oversized strings with null and parse `sic` into a numeric `sic_id`."""
    return blanks_to_null(feed, MAX_TEXT_LENGTH).withColumn(
        "sic_id", sic_code(F.col("sic"))
    )


def region_rules() -> Rules:
    return {
        "incomplete": any_null(REGION_FIELDS),
        "too_long": any_exceeds_length(REGIONS.length_limits("region_name")),
        "bad_hours": ~(
            is_clock_time(F.col("local_open")) & is_clock_time(F.col("local_close"))
        ),
    }


def exchange_rules() -> Rules:
    """Return rejection rules for a market's exchange entry, after the `region_id` lookup."""
    return {
        "incomplete": any_null(["region_name", "exchange_name"]),
        "too_long": any_exceeds_length(EXCHANGES.length_limits("exchange_name")),
        "unknown_region": F.col("region_id").isNull(),
    }


def industry_rules() -> Rules:
    return {"incomplete": any_null(INDUSTRY_FIELDS)}


def sic_rules() -> Rules:
    return {"incomplete": any_null(SIC_FIELDS), "bad_code": F.col("sic_id").isNull()}


def listing_rules() -> Rules:
    """Return rejection rules for a cleaned company row, after its three foreign key lookups."""
    in_scope = F.col("exchange_name").isin(*EXCHANGES_IN_SCOPE) & (
        F.col("currency") == CURRENCY_IN_SCOPE
    )
    return {
        "incomplete": any_null(LISTING_FIELDS),
        "out_of_scope": ~in_scope,
        "too_long": any_exceeds_length(COMPANIES.length_limits("ticker")),
        "unknown_exchange": F.col("exchange_id").isNull(),
        "unknown_industry": F.col("industry_id").isNull(),
        "unknown_sic": F.col("sic_id").isNull(),
    }
