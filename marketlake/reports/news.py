"""Reports on news coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.domain.news import item_rules, published_date
from marketlake.operators.rules import filter_valid_rows
from marketlake.sources.scratch import materialize

# 2^15 buckets give distinct counts a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def typed_news(items: DataFrame) -> tuple[DataFrame, int]:
    """Return valid articles' time, source and sentiment, and the count of unparseable timestamps.

    Both results are computed in a single pass.
    """
    columns = (
        "seq",
        "published_at",
        "source_name",
        "sentiment_score",
        "sentiment_label",
    )
    observation = Observation()
    items = items.observe(
        observation, F.count_if(item_rules()["bad_time"]).alias("n_unparsed")
    )
    return (
        materialize(filter_valid_rows(items).select(*columns)),
        observation.get["n_unparsed"],
    )


def unparsed_times(rejected_items: DataFrame) -> DataFrame:
    """Return items whose publication time is present but can't be parsed in the expected format."""
    unparsed = rejected_items.filter(item_rules()["bad_time"])
    return unparsed.select("seq", "batch_date", "source_name", "time_published")


def news_by_source(articles: DataFrame) -> DataFrame:
    """Count articles by source and sort by descending count."""
    counts = articles.groupBy("source_name").agg(F.count("*").alias("n_articles"))
    return counts.orderBy(F.desc("n_articles"))


def news_by_hour(articles: DataFrame) -> DataFrame:
    """Count articles by hour of publication, across all dates."""
    hour = F.hour("published_at").alias("hour_of_day")
    return (
        articles.groupBy(hour)
        .agg(F.count("*").alias("n_articles"))
        .orderBy("hour_of_day")
    )


def approx_ticker_coverage(mentions: DataFrame) -> DataFrame:
    """Estimate distinct ticker and URL counts per source and month.

    A null month marks the total across all months. Totals merge the monthly HyperLogLog sketches,
    so the mentions are scanned only once.
    """

    def build_hll_sketch(column: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)

    month_start = F.trunc(published_date(), "month").alias("month_start")
    monthly = mentions.groupBy("source_name", month_start).agg(
        F.count("*").alias("n_mentions"),
        build_hll_sketch("ticker").alias("tickers"),
        build_hll_sketch("url").alias("urls"),
    )
    grouping_sets = [["source_name", "month_start"], ["source_name"]]
    return monthly.groupingSets(grouping_sets, "source_name", "month_start").agg(
        F.sum("n_mentions").alias("n_mentions"),
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n_tickers"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("n_urls"),
    )
