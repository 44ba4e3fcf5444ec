"""Article linking, company co-mention graphs and point-in-time joins of news to companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import cooccurrence
from marketlake.operators.components import connected_components
from marketlake.operators.joins import lookup_join, disable_broadcast, tiled_join
from marketlake.operators.ordered import as_of_join
from marketlake.sources.scratch import materialize


def story_clusters(articles: DataFrame) -> DataFrame:
    """Cluster reprints (same title) and updates (same url) into stories by connected components.

    Each article links only to the first article with its title and the first with its url, so a
    recurring headline produces one edge per article rather than one per pair.
    """
    articles = materialize(articles.select("seq", "title", "url", "published_at"))
    edges = _edges_to_first_article(articles, "title").union(
        _edges_to_first_article(articles, "url")
    )
    components = connected_components(edges).toDF("seq", "story")
    clustered = materialize(
        articles.join(disable_broadcast(components), "seq", "left").select(
            "seq", "published_at", F.coalesce("story", "seq").alias("story")
        )
    )
    stories = clustered.groupBy("story").agg(
        F.min("seq").alias("story_seq"),
        F.count("*").alias("n_articles"),
        F.min("published_at").alias("first_published_at"),
    )
    return lookup_join(clustered, stories, ["story"], spread_by="seq").drop(
        "story", "published_at"
    )


def link_topics_by_title(tags: DataFrame, articles: DataFrame) -> DataFrame:
    """Link each tag to its own article and to same-title articles in the same or earlier batches.

    Recurring headlines inherently fan out, so a tiled join distributes the skewed keys over tasks.
    """
    tags = tags.select(
        "title", "batch_date", "seq", "entry_no", "topic_name", "relevance_score"
    )
    articles = articles.select(
        "title",
        F.col("batch_date").alias("linked_date"),
        F.col("seq").alias("linked_seq"),
    )
    return (
        tiled_join(tags, articles, "title", left_id="seq", right_id="linked_seq")
        .filter(F.col("linked_date") <= F.col("batch_date"))
        .select("seq", "entry_no", "linked_seq", "topic_name", "relevance_score")
    )


def backfill_mentions_as_of(mentions: DataFrame, companies: DataFrame) -> DataFrame:
    """Join each mention to the company version as of publication; null if none existed yet."""
    mentions = mentions.select("seq", "entry_no", "published_at", "ticker")
    versions = companies.select(
        "ticker", "loaded_at", "company_id", "is_delisted", "industry_sector"
    )
    return as_of_join(
        mentions,
        versions,
        "ticker",
        at=F.col("published_at"),
        since="loaded_at",
        spread_by="seq",
    )


def co_mentioned_companies(mentions: DataFrame) -> DataFrame:
    """Return co-mentioned ticker pairs with their shared article count and overlap ratio."""
    pairs = cooccurrence.pair_overlaps(_ticker_sets(mentions))
    return pairs.toDF("ticker_a", "ticker_b", "n_articles", "overlap")


def company_news_rank(mentions: DataFrame) -> DataFrame:
    """Compute each ticker's centrality in the co-mention graph. Influence scores sum to 1."""
    ranks = cooccurrence.centrality(_ticker_sets(mentions))
    return ranks.withColumnRenamed("item", "ticker")


def _ticker_sets(mentions: DataFrame) -> DataFrame:
    return cooccurrence.distinct_baskets(mentions, basket="seq", item="ticker")


def _edges_to_first_article(articles: DataFrame, key_col: str) -> DataFrame:
    keyed_articles = articles.filter(F.col(key_col) != "")
    duplicate_keys = (
        keyed_articles.groupBy(key_col)
        .agg(F.min("seq").alias("b"), F.count("*").alias("n_articles"))
        .filter(F.col("n_articles") > 1)
    )
    joined = lookup_join(keyed_articles, duplicate_keys, [key_col], spread_by="seq")
    return joined.select(F.col("seq").alias("a"), "b")
