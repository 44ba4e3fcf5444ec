"""Streaming sentiment aggregation by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.domain.news import extract_streaming_articles, extract_tags
from marketlake.functions.stats import weighted_mean
from marketlake.schemas import Field, TableSpec
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import runner

WINDOW_DURATION = "24 hours"
STEP = "6 hours"

TOPIC_SENTIMENT = TableSpec(
    "topic_sentiment",
    (
        Field("topic_name", required=True),
        Field("span_start", "timestamp_ntz", required=True),
        Field("n_tags", "bigint"),
        Field("sentiment", "double"),
    ),
    key=("topic_name", "span_start"),
)


def start_topic_sentiment(
    warehouse: Warehouse, news: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream relevance-weighted sentiment over sliding 24-hour windows into `topic_sentiment`.

    State holds each article's `seq` and three sums per window. Late-arriving articles update the
    windows they fall in.
    """
    table = warehouse.upsert_table(TOPIC_SENTIMENT)
    windowed_sentiment = (
        extract_tags(extract_streaming_articles(news, "topics", "sentiment_score"))
        .groupBy("topic_name", F.window("published_at", WINDOW_DURATION, STEP))
        .agg(
            F.count("*").alias("n_tags"),
            weighted_mean(F.col("sentiment_score"), F.col("relevance_score")).alias(
                "sentiment"
            ),
        )
        .withColumn("span_start", F.col("window.start"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.upsert_batch(table, batch_df, batch_id)

    return runner.start(
        warehouse, TOPIC_SENTIMENT.name, windowed_sentiment, process_batch, every
    )
