"""Run each streaming job in a sandbox against a directory of extracts.

Each query streams the directory's feeds into a sandbox warehouse until all input is consumed,
then returns the stream's output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.daily import articles_with_fact_counts
from marketlake.plans.provision import create_sandbox
from marketlake.schemas import (
    BAR_FEED,
    CANDLE_VALUE_COLUMNS,
    DIM_COMPANIES,
    FACT_CANDLES,
    NEWS_FEED,
    TableSpec,
)
from marketlake.sources.dataset import Dataset
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import bars_with_news, bursts, loads, quotes, sentiment


def stream_candle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars into an empty candle fact table and return its rows."""
    warehouse = _run(spark, data_dir, loads.start_candle_load, BAR_FEED)
    return warehouse.read(FACT_CANDLES).select(
        "seq", "company_id", "batch_date", *CANDLE_VALUE_COLUMNS
    )


def stream_news_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles loaded by the news stream, with their tag and mention counts."""
    warehouse = _run(spark, data_dir, loads.start_news_load, NEWS_FEED)
    return articles_with_fact_counts(warehouse).select(
        "seq", "batch_date", "url", "published_at", "n_tags", "n_mentions"
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market totals, counting redelivered and corrected bars only once."""
    warehouse = _run(spark, data_dir, quotes.start_daily_activity, BAR_FEED)
    return warehouse.upsert_table(quotes.DAILY_ACTIVITY).read()


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and its change from the previous trading day."""
    warehouse = _run(spark, data_dir, quotes.start_latest_quotes, BAR_FEED)
    return (
        warehouse.upsert_table(quotes.LATEST_QUOTES)
        .read()
        .drop("last_seq", "previous_seq")
    )


def stream_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's sentiment over 24-hour windows that slide every six hours."""
    warehouse = _run(spark, data_dir, sentiment.start_topic_sentiment, NEWS_FEED)
    return warehouse.upsert_table(sentiment.TOPIC_SENTIMENT).read()


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's bursts of news coverage."""
    warehouse = _run(spark, data_dir, bursts.start_news_bursts, NEWS_FEED)
    return (
        warehouse.upsert_table(bursts.NEWS_BURSTS)
        .read()
        .drop("summed_sentiment", "start_date")
    )


def stream_bars_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its ticker's trailing 24-hour mention count and mean sentiment."""
    warehouse = _run(
        spark, data_dir, bars_with_news.start_bars_with_news, BAR_FEED, NEWS_FEED
    )
    return (
        warehouse.upsert_table(bars_with_news.BARS_WITH_NEWS).read().drop("trade_date")
    )


def _run(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *feeds: TableSpec,
) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = create_sandbox(dataset, only=[DIM_COMPANIES])
    start(warehouse, *map(dataset.stream, feeds)).awaitTermination()
    return warehouse
