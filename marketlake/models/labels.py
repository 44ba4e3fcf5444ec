"""Sentiment classification from article text, for feed items that arrive unlabelled."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain.feeds import deduplicate_records

TRAINING_CUTOFF = date(2025, 1, 1)

N_WORD_BUCKETS = 2**18
# Most hash buckets are empty, so the default smoothing of 1 would dominate a small training set.
SMOOTHING = 0.01


def sentiment_label_model(
    feed: DataFrame, cut_off: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the feed's labelled items before `cut_off` and predict labels for all others."""
    items = deduplicate_records(feed)
    items = items.withColumnRenamed("overall_sentiment_label", "given_label")
    is_training_row = F.col("given_label").isNotNull() & (F.col("batch_date") < cut_off)
    predictions = predict_labels(
        items.filter(is_training_row), items.filter(~is_training_row)
    )
    return predictions.select("seq", "given_label", "predicted_label")


def predict_labels(train_df: DataFrame, items: DataFrame) -> DataFrame:
    """Add `predicted_label` to `items` using naive Bayes on the title and summary.

    The model is trained on `given_label` in `train_df` in a single pass. With fewer than two
    distinct labels, training is skipped and the prediction is the only label, or null if none.
    """
    indexer = StringIndexer(inputCol="given_label", outputCol="label").fit(train_df)
    labels = indexer.labelsArray[0]
    if len(labels) < 2:
        return items.withColumn(
            "predicted_label", F.lit(next(iter(labels), None)).cast("string")
        )
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        indexer.transform(_with_word_counts(train_df))
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=list(labels)
    )
    return decoder.transform(model.transform(_with_word_counts(items)))


def _with_word_counts(items: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", "title", "summary"))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_WORD_BUCKETS
    )
    return hashing_tf.transform(items.withColumn("words", words))
