"""Filter low-quality documents with two fixed rules and a decision list learned from labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import (
    with_pushdown_barrier,
    pack_input_row,
    sample_labelled_documents,
    text_or_empty,
    with_results,
)
from marketlake.llm.decision_list import DecisionList, learn_decision_list
from marketlake.llm.text_statistics import text_counts, text_features

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPORTED_COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> DecisionList:
    """Learn rules that identify documents whose `quality` label is not 1.

    The rules are fitted on the statistics of at most `max_training_rows` labelled documents,
    excluding those the fixed rules already reject. The list is empty unless both classes occur.
    """
    sample = _compute_quality_metrics(
        sample_labelled_documents(docs, labels, "quality", max_training_rows)
    )
    features = text_features(F.col("counts"))
    training_rows = sample.filter(~F.col("base_failed")).select(
        "row.doc_id", "row.label", *features.values()
    )
    matrix = np.array([row[1:] for row in sorted(training_rows.collect())], float)
    quality_labels, *feature_columns = matrix.reshape(-1, 1 + len(features)).T
    return learn_decision_list(
        dict(zip(features, feature_columns)), positive=quality_labels == 0
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate the quality rules for each row, in a single pass without a shuffle.

    Returns `doc_id`, five of the `text_counts`, `base_failed` (fewer than 50 words, or more than
    half of them in repeated windows), `kept`, and `rejected_by` (the first learned rule to match a
    document that passed the fixed rules).

    A null text is treated as empty and therefore fails. Each row is evaluated independently on its
    full text, so null ids and duplicate rows are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    counts = [F.col("counts")[name].alias(name) for name in _REPORTED_COUNTS]
    return _apply_quality_rules(docs, rules).select(
        "row.doc_id", *counts, "base_failed", "kept", "rejected_by"
    )


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns."""
    return with_results(_apply_quality_rules(docs, rules).filter("kept"))


def _compute_quality_metrics(docs: DataFrame) -> DataFrame:
    n_words = F.col("counts.n_words")
    n_repeats = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    counts = with_pushdown_barrier(text_counts(text_or_empty())).alias("counts")
    return docs.select(pack_input_row(), counts).withColumn("base_failed", base_failed)


def _apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    base_passed = ~F.col("base_failed")
    matched_rule = rules.first_match(text_features(F.col("counts")))
    return (
        _compute_quality_metrics(docs)
        .withColumn("rejected_by", F.when(base_passed, matched_rule))
        .withColumn("kept", base_passed & F.isnull("rejected_by"))
    )
