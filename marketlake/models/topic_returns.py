"""Regression of next-bar returns on per-topic sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain.bars import with_next_return
from marketlake.domain.news import published_date
from marketlake.operators.joins import disable_broadcast
from marketlake.operators.ridge import ridge_coefficients


def topic_return_model(
    tags: DataFrame, named_tickers: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return ridge regression coefficients of a ticker's next return on article topic sentiment.

    Unlike a per-topic mean, the joint fit separates the effects of co-occurring topics. All tickers
    in an article share the same features, so they are aggregated into one weighted row.
    """
    mentions = named_tickers.select("seq", "ticker", published_date()).distinct()
    targets = (
        with_next_return(mentions, bars)
        .groupBy("seq")
        .agg(
            F.count("*").alias("n_examples"),
            F.sum("next_return").alias("summed_target"),
        )
    )
    features = tags.groupBy("seq", F.col("topic_name").alias("feature")).agg(
        F.sum(F.col("sentiment_score") * F.col("relevance_score")).alias("value")
    )
    matrix_entries = features.join(disable_broadcast(targets), "seq").withColumnRenamed(
        "seq", "row_id"
    )
    return ridge_coefficients(matrix_entries).withColumnRenamed("feature", "topic_name")
