"""Entry points that run each model on a warehouse root or a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.domain.market_data import open_market_data
from marketlake.models import families, forecasts, labels, topic_returns
from marketlake.schemas import NEWS_FEED
from marketlake.sources.dataset import Dataset


def direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each ticker's next bar closes higher."""
    return forecasts.direction_forecast(open_market_data(spark, data_dir).daily_bars())


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the trading volume of each ticker's next bar."""
    return forecasts.volume_forecast(open_market_data(spark, data_dir).daily_bars())


def topic_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each topic's sentiment on the next return."""
    data = open_market_data(spark, data_dir)
    return topic_returns.topic_return_model(
        data.tags(), data.named_tickers(), data.daily_bars()
    )


def sentiment_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment from the text of post-cutoff or unlabelled items. Requires the news feed."""
    return labels.sentiment_label_model(Dataset(spark, data_dir).read(NEWS_FEED))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticker to one of three clusters of similar tickers."""
    return families.ticker_clusters(open_market_data(spark, data_dir).daily_bars())
