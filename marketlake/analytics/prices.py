"""Price trend analyses on `domain.bars.daily_bars`. Days without a bar are skipped, not filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain.bars import ticker_window, with_returns
from marketlake.functions.dates import explode_periods
from marketlake.functions.stats import has_multiple_values, weighted_mean
from marketlake.operators.smoothing import apply_exponential_smoothing

SHORT_WINDOW_BARS = 5
LONG_WINDOW_BARS = 20
RSI_PERIOD = 14
N_MOVERS = 10

# Treat averages within this fraction of the long one as equal, so rounding can't cause a crossover.
TREND_MARGIN = 1e-9


def period_ohlc(bars: DataFrame) -> DataFrame:
    """Aggregate bars into daily, weekly and monthly OHLC candles per ticker."""
    return (
        bars.select("*", explode_periods(F.col("trade_date"), "day", "week", "month"))
        .groupBy("ticker", "period_kind", "period_start")
        .agg(
            weighted_mean(F.col("vwap"), F.col("volume")).alias("vwap"),
            F.min_by("open_price", "trade_date").alias("open_price"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.sum("volume").alias("volume"),
            F.sum("n_trades").alias("n_trades"),
            F.count("*").alias("n_bars"),
        )
    )


def price_trend(bars: DataFrame) -> DataFrame:
    """Compute daily returns and 5- and 20-bar moving average closes (null for partial windows)."""
    return with_returns(bars).select(
        "ticker",
        "trade_date",
        "close_price",
        "daily_return",
        _moving_average_close(SHORT_WINDOW_BARS).alias("mean_5"),
        _moving_average_close(LONG_WINDOW_BARS).alias("mean_20"),
    )


def trend_crossovers(bars: DataFrame) -> DataFrame:
    """Return the bars where the short moving average crosses the long one."""
    spread = F.col("mean_5") - F.col("mean_20")
    tolerance = F.col("mean_20") * TREND_MARGIN
    prior_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        price_trend(bars)
        .withColumn(
            "trend", F.when(spread > tolerance, "up").when(-spread > tolerance, "down")
        )
        .withColumn(
            "previous_trend", F.last("trend", ignorenulls=True).over(prior_window)
        )
        .filter(F.col("trend") != F.col("previous_trend"))
        .select("ticker", "trade_date", "trend", "mean_5", "mean_20")
    )


def exponential_trend(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages and RSI of the close over each ticker's full history."""
    close = F.col("close_price")
    change = F.zeroifnull(close - F.lag(close).over(ticker_window()))
    series = bars.select(
        "ticker",
        "trade_date",
        close.alias("ema_5"),
        close.alias("ema_20"),
        F.greatest(change, F.lit(0.0)).alias("gain"),
        F.greatest(-change, F.lit(0.0)).alias("loss"),
    )
    smoothing_factors = {
        "ema_5": 2 / (SHORT_WINDOW_BARS + 1),
        "ema_20": 2 / (LONG_WINDOW_BARS + 1),
        "gain": 1 / RSI_PERIOD,
        "loss": 1 / RSI_PERIOD,
    }
    rsi = 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    return apply_exponential_smoothing(
        series, "ticker", "trade_date", smoothing_factors
    ).select("ticker", "trade_date", "ema_5", "ema_20", rsi.alias("strength"))


def ticker_risk_summary(bars: DataFrame) -> DataFrame:
    """Compute each ticker's total return, volatility, max drawdown and longest winning streak."""
    close = F.col("close_price")
    bar_no = F.col("bar_no")
    window = ticker_window()
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_non_gain_bar = F.max(F.when(F.col("gained"), None).otherwise(bar_no)).over(
        running_window
    )
    total_return = F.max_by(close, bar_no) / F.min_by(close, bar_no) - 1
    return (
        with_returns(bars)
        .withColumns(
            {
                "bar_no": F.row_number().over(window),
                "gained": close > F.lag(close).over(window),
                "drawdown": 1 - close / F.max(close).over(running_window),
            }
        )
        .withColumn("n_gains_running", bar_no - last_non_gain_bar)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            total_return.alias("total_return"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
            F.max("n_gains_running").cast("bigint").alias("longest_rise"),
        )
    )


def top_movers_daily(bars: DataFrame) -> DataFrame:
    """Return each day's top ten gainers and losers. Each task emits only its local top ten."""
    change = F.col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(change).desc(), "ticker"
    )
    return (
        with_returns(bars)
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= N_MOVERS)
        .select(
            "trade_date",
            "side",
            "rank_no",
            "ticker",
            "daily_return",
            "close_price",
            "volume",
        )
    )


def trend_forecast(bars: DataFrame) -> DataFrame:
    """Fit a linear regression of close on bar number per ticker and forecast the next close."""
    close = F.col("close_price")
    bar_no = F.col("bar_no")
    slope = F.col("slope")
    intercept = F.col("mean_close") - slope * (F.col("n_bars") + 1) / 2
    return (
        bars.withColumn("bar_no", F.row_number().over(ticker_window()))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            F.avg(close).alias("mean_close"),
            F.when(has_multiple_values(close), F.regr_slope(close, bar_no))
            .otherwise(0.0)
            .alias("slope"),
            F.when(has_multiple_values(close), F.regr_r2(close, bar_no)).alias(
                "r_squared"
            ),
        )
        .filter(F.col("n_bars") > 1)
        .select(
            "ticker",
            "n_bars",
            "slope",
            intercept.alias("intercept"),
            (intercept + slope * (F.col("n_bars") + 1)).alias("next_close"),
            "r_squared",
        )
    )


def _moving_average_close(n_bars: int) -> Column:
    rolling_window = ticker_window().rowsBetween(1 - n_bars, Window.currentRow)
    has_full_window = F.row_number().over(ticker_window()) >= n_bars
    return F.when(has_full_window, F.avg("close_price").over(rolling_window))
