"""Entry points that run each analysis on a warehouse root or a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import links, prices, sectors, sentiment, volumes
from marketlake.domain.market_data import open_market_data


def period_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly OHLC candles per ticker."""
    return prices.period_ohlc(open_market_data(spark, data_dir).daily_bars())


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and moving averages of the close per ticker."""
    return prices.price_trend(open_market_data(spark, data_dir).daily_bars())


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's moving average crossovers."""
    return prices.trend_crossovers(open_market_data(spark, data_dir).daily_bars())


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and RSI over each ticker's full history."""
    return prices.exponential_trend(open_market_data(spark, data_dir).daily_bars())


def ticker_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize buy-and-hold return and risk metrics per ticker."""
    return prices.ticker_risk_summary(open_market_data(spark, data_dir).daily_bars())


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers of each trading day."""
    return prices.top_movers_daily(open_market_data(spark, data_dir).daily_bars())


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per ticker and forecast the next close."""
    return prices.trend_forecast(open_market_data(spark, data_dir).daily_bars())


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ticker's volume is an outlier against its rolling baseline."""
    return volumes.volume_outliers(open_market_data(spark, data_dir).daily_bars())


def volume_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's volume with its close and absolute daily return."""
    return volumes.volume_price_correlation(
        open_market_data(spark, data_dir).daily_bars()
    )


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by mean daily return for each week and month."""
    data = open_market_data(spark, data_dir)
    return sectors.sector_performance(data.daily_bars(), data.companies())


def promising_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag industries that both gained and outperformed the market, per quarter."""
    data = open_market_data(spark, data_dir)
    return sectors.promising_industries(data.daily_bars(), data.companies())


def topic_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily news sentiment per topic."""
    return sentiment.topic_sentiment_daily(open_market_data(spark, data_dir).tags())


def company_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day news sentiment per company."""
    return sentiment.company_sentiment_daily(
        open_market_data(spark, data_dir).mentions()
    )


def topic_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return on the first trading day after news on each topic."""
    data = open_market_data(spark, data_dir)
    return sentiment.topic_price_effect(data.tags(), data.mentions(), data.daily_bars())


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each news source's sentiment with the next trading day's return."""
    data = open_market_data(spark, data_dir)
    return sentiment.sentiment_return_correlation(data.mentions(), data.daily_bars())


def news_before_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the news leading up to each large price move."""
    data = open_market_data(spark, data_dir)
    return sentiment.news_before_price_jumps(data.mentions(), data.daily_bars())


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into stories across reprints and updates."""
    return links.story_clusters(open_market_data(spark, data_dir).articles())


def link_topics_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link topics to articles by title, so a reprint's tags also apply to earlier articles."""
    data = open_market_data(spark, data_dir)
    return links.link_topics_by_title(data.tags(), data.articles())


def backfill_mentions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join historical mentions to the company version as of publication, not the current one."""
    data = open_market_data(spark, data_dir)
    return links.backfill_mentions_as_of(data.mentions(), data.companies())


def co_mentioned_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of companies mentioned in the same articles, with their overlap."""
    return links.co_mentioned_companies(open_market_data(spark, data_dir).mentions())


def company_news_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's centrality in the co-mention graph."""
    return links.company_news_rank(open_market_data(spark, data_dir).mentions())
