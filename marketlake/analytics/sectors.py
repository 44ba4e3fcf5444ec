"""Sector and industry performance. Tickers are classified by their current company version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain.bars import with_returns
from marketlake.domain.companies import get_current_versions
from marketlake.functions.dates import explode_periods
from marketlake.operators.medians import exact_median
from marketlake.sources.scratch import materialize

# Compare returns to this many decimal places so that floating-point error can't affect the result.
DECIMALS = 9

_INDUSTRY = ("industry_name", "industry_sector")


def sector_performance(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank sectors by mean daily return for each week and month."""
    period_cols = ("period_kind", "period_start")
    rank_window = Window.partitionBy(*period_cols).orderBy(
        F.round("mean_return", DECIMALS).desc()
    )
    return (
        with_returns(bars)
        .dropna(subset="daily_return")
        .join(
            get_current_versions(companies).select("ticker", "industry_sector"),
            "ticker",
        )
        .select("*", explode_periods(F.col("trade_date"), "week", "month"))
        .groupBy(*period_cols, "industry_sector")
        .agg(
            F.count("*").alias("n_returns"),
            F.avg("daily_return").alias("mean_return"),
            (F.count_if(F.col("daily_return") > 0) / F.count("*")).alias(
                "rising_share"
            ),
        )
        .withColumn("rank_no", F.dense_rank().over(rank_window))
    )


def promising_industries(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Flag industries whose median quarterly return is positive and above the market median."""
    gain = (
        F.max_by("close_price", "trade_date") / F.min_by("close_price", "trade_date")
        - 1
    )
    quarterly_gains = materialize(
        bars.groupBy("ticker", F.trunc("trade_date", "quarter").alias("quarter_start"))
        .agg(gain.alias("gain"), F.count("*").alias("n_bars"))
        .filter(F.col("n_bars") > 1)
        .join(get_current_versions(companies), "ticker")
        .select("quarter_start", *_INDUSTRY, "gain")
    )
    market_medians = exact_median(quarterly_gains, ["quarter_start"], "gain").select(
        "quarter_start", F.col("median").alias("market_gain")
    )
    excess_return = F.col("median") - F.greatest("market_gain", F.lit(0.0))
    return (
        exact_median(quarterly_gains, ["quarter_start", *_INDUSTRY], "gain")
        .join(market_medians, "quarter_start")
        .select(
            "quarter_start",
            *_INDUSTRY,
            F.col("n_values").alias("n_tickers"),
            F.col("median").alias("median_gain"),
            "market_gain",
            (excess_return > 10.0**-DECIMALS).alias("is_promising"),
        )
    )
