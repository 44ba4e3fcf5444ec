"""News feed validation and extraction of articles, topic tags and ticker mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.domain.companies import filter_known_tickers
from marketlake.domain.feeds import deduplicate_records
from marketlake.functions.dates import parse_compact_timestamp
from marketlake.functions.numbers import finite_number
from marketlake.operators.dedupe import deduplicate_stream
from marketlake.operators.rules import Rules, filter_valid_rows, any_null, apply_rules

REQUIRED_COLUMNS = (
    "title",
    "url",
    "time_published",
    "overall_sentiment_score",
    "overall_sentiment_label",
)
ARTICLE_COLUMN_RENAMES = {
    "overall_sentiment_score": "sentiment_score",
    "overall_sentiment_label": "sentiment_label",
}


def item_rules() -> Rules:
    """Return rejection rules for news items. Requires the `published_at` column."""
    return {
        "incomplete": any_null(REQUIRED_COLUMNS),
        "bad_time": F.col("time_published").isNotNull()
        & F.col("published_at").isNull(),
    }


def topic_entry_rules(entry: Column) -> Rules:
    return {
        "no_topic": entry["topic"].isNull(),
        "bad_relevance": finite_number(entry["relevance_score"]).isNull(),
    }


def ticker_entry_rules(entry: Column) -> Rules:
    return {
        "no_ticker": entry["ticker"].isNull(),
        "no_label": entry["ticker_sentiment_label"].isNull(),
        "bad_relevance": finite_number(entry["relevance_score"]).isNull(),
        "bad_sentiment": finite_number(entry["ticker_sentiment_score"]).isNull(),
    }


def with_published_at(feed: DataFrame) -> DataFrame:
    return feed.withColumn(
        "published_at", parse_compact_timestamp(F.col("time_published"))
    )


def published_date() -> Column:
    """Return the publication date as given. It differs from the batch date for late arrivals."""
    return F.col("published_at").cast("date").alias("published_date")


def validate_items(feed: DataFrame) -> DataFrame:
    """Add `published_at` and a `reject_reason`, which is null for valid items."""
    return apply_rules(with_published_at(feed), item_rules())


def to_articles(validated_items: DataFrame) -> DataFrame:
    return filter_valid_rows(validated_items).withColumnsRenamed(ARTICLE_COLUMN_RENAMES)


def extract_articles(feed: DataFrame) -> DataFrame:
    """Return valid, deduplicated articles with their nested arrays intact."""
    return deduplicate_records(to_articles(validate_items(feed)))


def extract_streaming_articles(stream: DataFrame, *columns: str) -> DataFrame:
    """Return a stream of valid, deduplicated articles with `seq`, `published_at` and `columns`."""
    articles = to_articles(validate_items(stream)).select(
        "seq", "published_at", *columns
    )
    return deduplicate_stream(articles, "seq")


def explode_topics(articles: DataFrame) -> DataFrame:
    """Explode topics into one row per `entry`, with `topic_name` and `relevance_score`."""
    entry = F.col("entry")
    return _explode_entries(articles, "topics").withColumns(
        {
            "topic_name": entry["topic"],
            "relevance_score": finite_number(entry["relevance_score"]),
        }
    )


def explode_tickers(articles: DataFrame) -> DataFrame:
    """Explode tickers into one row per `entry`. Ticker sentiment overwrites article sentiment."""
    entry = F.col("entry")
    return _explode_entries(articles, "ticker_sentiment").withColumns(
        {
            "ticker": entry["ticker"],
            "relevance_score": finite_number(entry["relevance_score"]),
            "sentiment_score": finite_number(entry["ticker_sentiment_score"]),
            "sentiment_label": entry["ticker_sentiment_label"],
        }
    )


def extract_tags(articles: DataFrame) -> DataFrame:
    """Return valid topic entries, including duplicates."""
    entries = explode_topics(articles)
    return filter_valid_rows(
        apply_rules(entries, topic_entry_rules(F.col("entry")))
    ).drop("entry")


def extract_valid_ticker_entries(articles: DataFrame) -> DataFrame:
    entries = explode_tickers(articles)
    return filter_valid_rows(
        apply_rules(entries, ticker_entry_rules(F.col("entry")))
    ).drop("entry")


def extract_mentions(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """Return valid ticker entries that match a known company, including duplicates."""
    return filter_known_tickers(extract_valid_ticker_entries(articles), companies)


def _explode_entries(articles: DataFrame, column: str) -> DataFrame:
    exploded = articles.select("*", F.posexplode(column).alias("entry_no", "entry"))
    return exploded.drop("topics", "ticker_sentiment")
