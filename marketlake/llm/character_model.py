"""A character n-gram language model over a corpus's words, with counts aggregated in Spark.

The counts grow with the corpus, so they stay in a DataFrame. Each task gets only the rows it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import text_or_empty
from marketlake.llm.shuffles import stored

NGRAM_ORDER = 5
WORD_START = " " * (NGRAM_ORDER - 1)

# Pseudocount given to the lower-order model, and the base probability of an unseen character.
SMOOTHING = 4
UNSEEN_PROBABILITY = 1e-4


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Return `gram`, `count` and `n_followers` for within-word n-grams up to `NGRAM_ORDER`.

    Words are lowercased, and every non-letter character is treated as a space.
    """
    token = F.explode(F.split(text_or_empty(), " ")).alias("token")
    token_counts = docs.select(token).groupBy("token").count()
    # Split very long letter runs into several words, since `substring` is linear in its offset.
    word = F.explode(F.regexp_extract_all(F.lower("token"), F.lit(r"\p{L}{1,100}"), 0))

    def sum_counts_by(rows: DataFrame, key: Column) -> DataFrame:
        keyed_counts = rows.select(key.alias("text"), "count")
        return keyed_counts.groupBy("text").agg(F.sum("count").alias("count"))

    words = sum_counts_by(token_counts, word).withColumn(
        "text", F.concat(F.lit(WORD_START), "text", F.lit(" "))
    )
    words = words.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("text") - NGRAM_ORDER + 1))
    )
    start, end = F.col("start"), F.col("end")
    return stored(
        sum_counts_by(words, F.substring("text", F.col("at"), NGRAM_ORDER))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(NGRAM_ORDER - 1))))
        .withColumn("end", F.explode(F.lit([NGRAM_ORDER - 1, NGRAM_ORDER])))
        .groupBy(F.substring("text", start + 1, end - start).alias("gram"))
        .agg(
            F.sum(F.when(end == NGRAM_ORDER, F.col("count")).otherwise(0)).alias(
                "count"
            ),
            F.sum(F.when(end < NGRAM_ORDER, F.col("count")).otherwise(0)).alias(
                "n_followers"
            ),
        )
    )


def get_required_ngrams(ngrams: Iterable[str]) -> set[str]:
    """Return the `count_ngrams` keys required to score `ngrams`."""
    required, suffixes = set(), set(ngrams)
    while suffixes := suffixes - {""}:
        required |= suffixes | {ngram[:-1] for ngram in suffixes}
        suffixes = {ngram[1:] for ngram in suffixes}
    return required


class CharacterModel:
    """Interpolated n-gram model over a subset of `count_ngrams`. Missing n-grams count as unseen."""

    def __init__(self, rows: pa.Table):
        ngrams = rows["gram"].to_numpy()
        self._counts = dict(zip(ngrams, rows["count"].to_numpy().tolist()))
        self._n_followers = dict(zip(ngrams, rows["n_followers"].to_numpy().tolist()))
        self._known = {"": UNSEEN_PROBABILITY}

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the last character given the preceding ones."""
        return -math.log(self._probability(ngram))

    def _probability(self, ngram: str) -> float:
        if ngram not in self._known:
            smoothed_count = self._counts.get(ngram, 0) + SMOOTHING * self._probability(
                ngram[1:]
            )
            self._known[ngram] = smoothed_count / (
                self._n_followers.get(ngram[:-1], 0) + SMOOTHING
            )
        return self._known[ngram]
