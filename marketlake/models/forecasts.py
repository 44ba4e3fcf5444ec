"""Next-bar forecasts, each from a single model shared by all tickers.

Models are trained only on bars before the cutoff, including their targets, and score bars on or
after it. Features are backward-looking, so forecasts have no look-ahead bias.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain.bars import ticker_window, with_returns
from marketlake.functions.stats import clamp, log_count
from marketlake.sources.scratch import materialize

TRAINING_CUTOFF = date(2024, 11, 1)

# Larger returns are mostly unadjusted stock splits and would distort the fit unless clipped.
MAX_RETURN = 0.1
MAX_LOG_VOLUME = math.log(2**63)
REG_PARAM = 1e-3


def direction_forecast(bars: DataFrame, cut_off: date = TRAINING_CUTOFF) -> DataFrame:
    """Return the probability `p_up` that the next bar closes higher, and the actual `went_up`."""
    went_up = F.lead("close_price").over(ticker_window()) > F.col("close_price")
    clipped_return = clamp(F.col("daily_return"), F.lit(-MAX_RETURN), F.lit(MAX_RETURN))
    log_volume = log_count(F.col("volume"))
    features = [
        clipped_return,
        F.signum(clipped_return),
        F.tanh(log_volume - _rolling_mean(log_volume, 20)),
    ]
    train_df, test_df = _train_test_split(bars, features, went_up, cut_off)

    if train_df.isEmpty():
        scored = test_df.withColumn("p_up", F.lit(0.5))
    else:
        labelled = train_df.withColumn("label", F.col("target").cast("double"))
        model = LogisticRegression(regParam=REG_PARAM).fit(labelled)
        scored = test_df.withColumn("p_up", 1 / (1 + F.exp(-_linear_score(model))))
    return scored.select(
        "ticker", "trade_date", F.col("target").alias("went_up"), "p_up"
    )


def volume_forecast(bars: DataFrame, cut_off: date = TRAINING_CUTOFF) -> DataFrame:
    """Return a next-bar volume `forecast`, fitted on a log scale, and the actual `next_volume`."""
    log_volume = log_count(F.col("volume"))
    expanding_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    features = [
        log_volume,
        _rolling_mean(log_volume, 5),
        _rolling_mean(log_volume, 20),
        F.avg(log_volume).over(expanding_window),
    ]
    next_volume = F.lead("volume").over(ticker_window())
    train_df, test_df = _train_test_split(bars, features, next_volume, cut_off)

    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", F.element_at("features", -1))
    else:
        labelled = train_df.withColumn("label", log_count(F.col("target")))
        model = LinearRegression(regParam=REG_PARAM).fit(labelled)
        scored = test_df.withColumn("prediction", _linear_score(model))
    forecast = F.expm1(clamp(F.col("prediction"), F.lit(0.0), F.lit(MAX_LOG_VOLUME)))
    return scored.select(
        "ticker",
        "trade_date",
        F.col("target").alias("next_volume"),
        forecast.alias("forecast"),
    )


def _linear_score(model: LogisticRegressionModel | LinearRegressionModel) -> Column:
    """Return the model's linear predictor as an expression over the `features` array.

    Avoids `model.transform`, which may serialize the model's training summary and with it the
    SparkSession. The session is not serializable once any of its jobs has used `observe`.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    return sum(
        (F.col("features")[i] * weight for i, weight in weights), F.lit(model.intercept)
    )


def _rolling_mean(value: Column, n_bars: int) -> Column:
    return F.avg(value).over(ticker_window().rowsBetween(1 - n_bars, Window.currentRow))


def _train_test_split(
    bars: DataFrame, features: Sequence[Column], target: Column, cut_off: date
) -> tuple[DataFrame, DataFrame]:
    """Split bars into training and test sets at `cut_off`, excluding each ticker's first bar."""
    feature_rows = with_returns(bars).select(
        "ticker",
        "trade_date",
        "previous_date",
        F.lead("trade_date").over(ticker_window()).alias("target_date"),
        F.array(*features).alias("features"),
        target.alias("target"),
    )
    examples = materialize(feature_rows.dropna(subset="previous_date"))
    train_df = examples.filter(F.col("target_date") < cut_off)
    test_df = examples.filter(F.col("trade_date") >= cut_off)
    return train_df.withColumn("features", array_to_vector("features")), test_df
