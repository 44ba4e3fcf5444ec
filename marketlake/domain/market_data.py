"""Report inputs, read from a loaded warehouse or directly from a folder of extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.domain import news
from marketlake.domain.bars import daily_bars
from marketlake.domain.feeds import deduplicate_records
from marketlake.operators.joins import lookup_join, disable_broadcast, union_all
from marketlake.operators.rules import rejected
from marketlake.sources.dataset import Dataset
from marketlake.sources.warehouse import Warehouse


class MarketData(ABC):
    """Reader for companies, candles and news. In news DataFrames, `seq` identifies the article."""

    def __init__(self, tables: Dataset | Warehouse):
        self._tables = tables

    def companies(self) -> DataFrame:
        return self._tables.read(schemas.DIM_COMPANIES)

    def candles(self) -> DataFrame:
        return self._tables.read(schemas.FACT_CANDLES)

    def daily_bars(self) -> DataFrame:
        return daily_bars(self.candles(), self.companies())

    @abstractmethod
    def articles(self) -> DataFrame:
        """Return one row per article, with the columns of the article dimension."""

    @abstractmethod
    def rejected_items(self) -> DataFrame:
        """Return news items that failed validation, with `published_at` and `reject_reason`."""

    @abstractmethod
    def items(self) -> DataFrame:
        """Return articles and rejected items in one pass. `reject_reason` is null for articles."""

    @abstractmethod
    def tags(self) -> DataFrame:
        """Return the article columns with each tag's `entry_no`, `topic_name` and `relevance_score`."""

    @abstractmethod
    def mentions(self) -> DataFrame:
        """Return the article columns with `entry_no`, a known `ticker` and that entry's scores."""

    @abstractmethod
    def named_tickers(self) -> DataFrame:
        """Like `mentions`, but include entries with invalid scores if the source retains them."""


def open_market_data(spark: SparkSession, path: str) -> MarketData:
    """Open `path`, which is either a warehouse root or a folder of extracts."""
    warehouse = Warehouse(spark, path)
    return (
        _WarehouseMarketData(warehouse)
        if warehouse.exists()
        else _ExtractMarketData(Dataset(spark, path))
    )


class _ExtractMarketData(MarketData):
    """Reader for extracts. Validates the raw news feed on read, using the warehouse load rules."""

    def articles(self) -> DataFrame:
        return news.extract_articles(self._tables.read(schemas.NEWS_FEED))

    def rejected_items(self) -> DataFrame:
        return deduplicate_records(
            rejected(news.validate_items(self._tables.read(schemas.NEWS_FEED)))
        )

    def items(self) -> DataFrame:
        validated_items = news.validate_items(self._tables.read(schemas.NEWS_FEED))
        return deduplicate_records(
            validated_items.withColumnsRenamed(news.ARTICLE_COLUMN_RENAMES)
        )

    def tags(self) -> DataFrame:
        return news.extract_tags(self.articles())

    def mentions(self) -> DataFrame:
        return news.extract_mentions(self.articles(), self.companies())

    def named_tickers(self) -> DataFrame:
        return news.explode_tickers(self.articles())


class _WarehouseMarketData(MarketData):
    def articles(self) -> DataFrame:
        return self._tables.read(schemas.DIM_NEWS).withColumn("seq", F.col("news_id"))

    def rejected_items(self) -> DataFrame:
        return news.with_published_at(self._tables.read(schemas.REJECTED_NEWS))

    def items(self) -> DataFrame:
        return union_all([self.articles(), self.rejected_items()])

    def tags(self) -> DataFrame:
        facts = self._tables.read(schemas.FACT_NEWS_TOPICS).drop("batch_date")
        topics = self._tables.read(schemas.DIM_TOPICS)
        enriched_facts = lookup_join(facts, topics, ["topic_id"], spread_by="news_id")
        return disable_broadcast(enriched_facts).join(self.articles(), "news_id")

    def mentions(self) -> DataFrame:
        facts = self._tables.read(schemas.FACT_NEWS_COMPANIES).drop("batch_date")
        tickers = self.companies().select("company_id", "ticker")
        enriched_facts = lookup_join(
            facts, tickers, ["company_id"], spread_by="news_id"
        )
        articles = self.articles().drop("sentiment_score", "sentiment_label")
        return disable_broadcast(enriched_facts).join(articles, "news_id")

    def named_tickers(self) -> DataFrame:
        return self.mentions()
