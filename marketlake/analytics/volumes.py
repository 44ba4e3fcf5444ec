"""Volume outlier detection and volume-price correlation on `domain.bars.daily_bars`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain.bars import ticker_window, with_returns
from marketlake.functions.stats import correlation

BASELINE_BARS = 20
OUTLIER_Z_SCORE = 3


def volume_outliers(bars: DataFrame) -> DataFrame:
    """Return bars whose volume is over three standard deviations from the prior 20-bar mean."""
    baseline_window = ticker_window().rowsBetween(-BASELINE_BARS, -1)
    return (
        bars.select(
            "ticker",
            "trade_date",
            "volume",
            F.avg("volume").over(baseline_window).alias("mean_volume"),
            F.stddev_samp("volume").over(baseline_window).alias("sd_volume"),
            F.row_number().over(ticker_window()).alias("bar_no"),
        )
        .withColumn(
            "z_score", F.try_divide(F.col("volume") - F.col("mean_volume"), "sd_volume")
        )
        .filter(
            (F.col("bar_no") > BASELINE_BARS) & (F.abs("z_score") > OUTLIER_Z_SCORE)
        )
        .drop("bar_no")
    )


def volume_price_correlation(bars: DataFrame) -> DataFrame:
    """Correlate each ticker's volume with its close and absolute daily return."""
    volume = F.col("volume")
    return (
        with_returns(bars)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            correlation(volume, F.col("close_price")).alias("corr_price"),
            correlation(volume, F.abs("daily_return")).alias("corr_move"),
        )
    )
