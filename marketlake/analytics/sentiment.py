"""News sentiment by topic and company, and its relationship to price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain.bars import with_next_return, with_returns
from marketlake.domain.news import published_date
from marketlake.functions.stats import correlation, weighted_mean
from marketlake.operators.joins import disable_broadcast

TRAILING_DAYS = 7
JUMP_RETURN = 0.05
DAYS_BEFORE_JUMP = 3


def topic_sentiment_daily(tags: DataFrame) -> DataFrame:
    """Compute relevance-weighted article sentiment per topic and publication date."""
    return tags.groupBy("topic_name", published_date()).agg(
        F.count("*").alias("n_tags"),
        F.count_distinct("seq").alias("n_articles"),
        weighted_mean(F.col("sentiment_score"), F.col("relevance_score")).alias(
            "sentiment"
        ),
    )


def company_sentiment_daily(mentions: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day relevance-weighted sentiment per ticker."""
    window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("published_date"))
        .rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    )
    trailing_sentiment = F.try_divide(
        F.sum("weighted").over(window), F.sum("weight").over(window)
    )
    return (
        mentions.groupBy("ticker", published_date())
        .agg(
            F.count("*").alias("n_mentions"),
            F.sum(F.col("relevance_score") * F.col("sentiment_score")).alias(
                "weighted"
            ),
            F.sum("relevance_score").alias("weight"),
        )
        .select(
            "ticker",
            "published_date",
            "n_mentions",
            F.try_divide("weighted", "weight").alias("sentiment"),
            F.sum("n_mentions").over(window).alias("n_mentions_7d"),
            trailing_sentiment.alias("sentiment_7d"),
        )
    )


def topic_price_effect(
    tags: DataFrame, mentions: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute the mean next-trading-day return of the tickers mentioned in each topic's articles.

    Returns are pre-aggregated per article to avoid a cross product of its topics and tickers.
    """
    article_tickers = mentions.select("seq", "ticker", published_date()).distinct()
    article_returns = (
        with_next_return(article_tickers, bars)
        .groupBy("seq")
        .agg(
            F.count("*").alias("n_events"), F.sum("next_return").alias("summed_return")
        )
    )
    return (
        tags.select("seq", "topic_name")
        .distinct()
        .join(disable_broadcast(article_returns), "seq")
        .groupBy("topic_name")
        .agg(
            F.sum("n_events").alias("n_events"),
            (F.sum("summed_return") / F.sum("n_events")).alias("mean_return"),
        )
    )


def sentiment_return_correlation(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Correlate mention sentiment with the ticker's next-trading-day return, per news source."""
    scores = mentions.select(
        "source_name", "ticker", published_date(), "sentiment_score"
    )
    return (
        with_next_return(scores, bars)
        .groupBy("source_name")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation(F.col("sentiment_score"), F.col("next_return")).alias(
                "correlation"
            ),
        )
    )


def news_before_price_jumps(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the mention count and most relevant article URL for each price move over 5%.

    The lookback covers the day of the move and the three calendar days before it.
    """
    relevance_sort_key = F.struct(
        (-F.col("relevance_score")).alias("rank"), "seq", "url"
    )
    daily_news = mentions.groupBy("ticker", published_date()).agg(
        F.count("*").alias("n_mentions"), F.min(relevance_sort_key).alias("top")
    )
    lookback_dates = F.array(
        *(F.date_sub("trade_date", n) for n in range(DAYS_BEFORE_JUMP + 1))
    )
    return (
        with_returns(bars)
        .filter(F.abs("daily_return") > JUMP_RETURN)
        .withColumn("published_date", F.explode(lookback_dates))
        .join(disable_broadcast(daily_news), ["ticker", "published_date"], "left")
        .groupBy("ticker", "trade_date", "daily_return")
        .agg(
            F.zeroifnull(F.sum("n_mentions")).alias("n_mentions"),
            F.min("top")["url"].alias("top_url"),
        )
    )
