"""Report entry points. Each reads from a warehouse root or a directory of extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.domain.companies import get_current_versions
from marketlake.domain.market_data import open_market_data
from marketlake.reports import companies, news, trading

logger = logging.getLogger(__name__)


def current_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every ticker, including delisted ones."""
    return get_current_versions(open_market_data(spark, data_dir).companies())


def company_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's history as validity periods, without duplicates from reruns."""
    return companies.version_history(open_market_data(spark, data_dir).companies())


def companies_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers by exchange."""
    return companies.count_by(
        open_market_data(spark, data_dir).companies(), "exchange_name"
    )


def companies_by_delisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and delisted tickers."""
    return companies.count_by(
        open_market_data(spark, data_dir).companies(), "is_delisted"
    )


def companies_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers by industry sector."""
    return companies.rank_by(
        open_market_data(spark, data_dir).companies(), "industry_sector"
    )


def companies_by_sic_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers by SIC sector."""
    return companies.rank_by(
        open_market_data(spark, data_dir).companies(), "sic_sector"
    )


def companies_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers by security category."""
    return companies.rank_by(open_market_data(spark, data_dir).companies(), "category")


def typed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle fact table with analysis-ready column types."""
    return trading.typed_candles(open_market_data(spark, data_dir).candles())


def daily_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market-wide trading activity by day."""
    return trading.daily_market_activity(open_market_data(spark, data_dir).candles())


def avg_volume_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean volume per candle for each industry sector."""
    data = open_market_data(spark, data_dir)
    return trading.mean_volume_by(data.candles(), data.companies(), "industry_sector")


def avg_volume_by_sic_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean volume per candle for each SIC sector."""
    data = open_market_data(spark, data_dir)
    return trading.mean_volume_by(data.candles(), data.companies(), "sic_sector")


def top_companies_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten company names by volume, counting current versions only."""
    data = open_market_data(spark, data_dir)
    return trading.top_companies(data.candles(), data.companies())


def top_companies_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten company names by volume, including historical versions."""
    data = open_market_data(spark, data_dir)
    return trading.top_companies(data.candles(), data.companies(), all_versions=True)


def trading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading by month, exchange and sector, with subtotals."""
    data = open_market_data(spark, data_dir)
    return trading.trading_rollup(data.candles(), data.companies())


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume quantiles per sector and month, as thresholds for unusual trading."""
    data = open_market_data(spark, data_dir)
    return trading.approx_volume_quantiles(data.candles(), data.companies())


def typed_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed articles and log how many items were dropped for unparseable timestamps."""
    articles, n_unparsed = news.typed_news(open_market_data(spark, data_dir).items())
    if n_unparsed:
        logger.warning(
            "%d news times don't parse; unparsed_news_times lists them", n_unparsed
        )
    return articles


def unparsed_news_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news items rejected because their publication time cannot be parsed."""
    return news.unparsed_times(open_market_data(spark, data_dir).rejected_items())


def news_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize articles by source."""
    return news.news_by_source(open_market_data(spark, data_dir).articles())


def news_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize articles by the hour of day they were published."""
    return news.news_by_hour(open_market_data(spark, data_dir).articles())


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies each source covers, per month and overall."""
    return news.approx_ticker_coverage(open_market_data(spark, data_dir).mentions())
