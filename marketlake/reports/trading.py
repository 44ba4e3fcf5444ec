"""Reports on the candle fact table. Duplicates and anomalous values are not filtered out.

Candles are pre-aggregated per company before joining the dimension, so the join is no larger than
the dimension itself and heavily traded tickers do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain.bars import with_trade_date
from marketlake.domain.companies import get_current_versions
from marketlake.functions.dates import utc_date
from marketlake.operators.joins import lookup_join
from marketlake.schemas import PRICE_COLUMNS

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def typed_candles(candles: DataFrame) -> DataFrame:
    """Return candles with `epoch_ms` converted to a timestamp and null `is_otc` set to false."""
    bar_time = F.timestamp_millis("epoch_ms").alias("bar_time")
    return candles.fillna({"is_otc": False}).select(
        "candle_id",
        "company_id",
        "volume",
        *PRICE_COLUMNS,
        bar_time,
        "n_trades",
        "is_otc",
    )


def daily_market_activity(candles: DataFrame) -> DataFrame:
    """Aggregate volume, trades and OTC candle counts by event date, oldest first."""
    return (
        with_trade_date(candles)
        .groupBy("trade_date")
        .agg(
            F.sum("volume").alias("total_volume"),
            F.sum("n_trades").alias("total_trades"),
            F.count_if("is_otc").alias("n_otc"),
        )
        .orderBy("trade_date")
    )


def mean_volume_by(
    candles: DataFrame, companies: DataFrame, group_column: str
) -> DataFrame:
    """Return the rounded mean candle volume of current versions by `group_column`, descending."""
    return (
        _join_totals_to_versions(candles, get_current_versions(companies))
        .groupBy(group_column)
        .agg(
            F.round(F.sum("unbounded_volume") / F.sum("n_candles")).alias("avg_volume")
        )
        .orderBy(F.desc("avg_volume"))
    )


def top_companies(
    candles: DataFrame,
    companies: DataFrame,
    top_n: int = 10,
    all_versions: bool = False,
) -> DataFrame:
    """Return the top company names by volume, combining tickers that share a name.

    Only candles linked to a ticker's current version are included, unless `all_versions` is set.
    """
    versions = (
        _with_current_attributes(companies)
        if all_versions
        else get_current_versions(companies)
    )
    return (
        _join_totals_to_versions(candles, versions)
        .groupBy("company_name")
        .agg(
            F.sum("volume").alias("total_volume"),
            F.sum("n_trades").alias("total_trades"),
        )
        .orderBy(F.desc("total_volume"), F.asc_nulls_last("company_name"))
        .limit(top_n)
    )


def trading_rollup(candles: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up totals by month, current exchange and current sector, with subtotals per `depth`."""
    levels = ("month_start", "exchange_name", "industry_sector")
    return (
        candles.groupBy("company_id", _month_start())
        .agg(
            F.count("*").alias("n_candles"),
            F.sum("volume").alias("volume"),
            F.sum(F.col("volume") * F.col("vwap")).alias("turnover"),
        )
        .join(_with_current_attributes(companies), "company_id")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_candles").alias("n_candles"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.sum("volume").alias("total_volume"),
            F.sum("turnover").alias("turnover"),
        )
        .select("depth", *levels, "n_candles", "n_tickers", "total_volume", "turnover")
    )


def approx_volume_quantiles(candles: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate volume quantiles by month and sector (as of load time) using mergeable sketches."""
    sectors = companies.select("company_id", "industry_sector")
    estimates = F.percentile_approx(
        "volume", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(candles, sectors, ["company_id"], spread_by="candle_id")
        .groupBy("industry_sector", _month_start())
        .agg(F.count("*").alias("n_candles"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def _month_start() -> Column:
    return F.trunc(utc_date(F.col("epoch_ms")), "month").alias("month_start")


def _with_current_attributes(companies: DataFrame) -> DataFrame:
    """Map each version's `company_id` to the attributes of its ticker's current version."""
    current = get_current_versions(companies).drop("company_id")
    versions = companies.select("company_id", "ticker")
    return lookup_join(versions, current, ["ticker"], spread_by="company_id")


def _join_totals_to_versions(candles: DataFrame, versions: DataFrame) -> DataFrame:
    totals = candles.groupBy("company_id").agg(
        F.count("*").alias("n_candles"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("volume").cast("double")).alias("unbounded_volume"),
        F.sum("n_trades").alias("n_trades"),
    )
    return totals.join(versions, "company_id")
