"""Toxicity scoring for documents, applied after restoring obfuscated words.

The score is a noisy-OR over terms: each term has an independent probability of making a document
toxic, so adding benign text cannot dilute the score. Terms are whole words and their prefixes,
which lets the model generalize to other forms of a word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.character_model import count_ngrams
from marketlake.llm.corpus import sample_labelled_documents, text_or_empty
from marketlake.llm.ragged import iter_chunk_slices, filter_list_values
from marketlake.llm.restoration import restored_tokens, with_corrections
from marketlake.llm.shuffles import stored, workspace

# Prefix lengths used to extract terms from a word plus its trailing space.
TERM_LENGTHS = (4, 5, 6, 7, 8, 40)

# Minimum log-likelihood ratio for a term's association with toxicity to count as significant.
MIN_EVIDENCE = 6.0

MAX_STEPS = 5_000

# Bytes of text a worker processes per chunk. Tokens and terms use many times that much memory.
SCORING_CHUNK_BYTES = 1 << 20
TRAINING_CHUNK_BYTES = 1 << 18

_WORD_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class NoisyOr:
    """Noisy-OR classifier with per-term probabilities and a baseline for text matching no term."""

    chances: Mapping[str, float]
    base_chance: float

    @property
    def any_term(self) -> str:
        """Regex matching the tokens that can affect a score."""
        return "|".join(sorted({term.rstrip() for term in self.chances})) or "^$"

    def score(self, restored_text: str) -> float:
        clean_probs = sorted(
            1 - self.chances[term]
            for term in self.chances.keys() & _extract_terms(restored_text)
        )
        return 1 - math.prod(clean_probs, start=1 - self.base_chance)

    def scores(self, tokens: pa.ListArray) -> list[float]:
        """Return the `score` of each text, given its restored tokens."""
        is_relevant = pc.match_substring_regex(tokens.values.dictionary, self.any_term)
        return list(
            map(
                self.score,
                _join_tokens(filter_list_values(tokens, is_relevant)).to_pylist(),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A spelling model (the `count_ngrams` table) and a toxicity classifier."""

    ngrams: DataFrame
    classifier: NoisyOr


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train the spelling model on all `docs` and the classifier on the `toxic` label.

    The classifier is fitted on the full text of at most `max_training_rows` labelled documents,
    using the `max_terms` most predictive terms. If either class is missing from the labels, all
    texts get the same score.
    """

    def extract_batch_terms(batches):
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], TRAINING_CHUNK_BYTES):
                texts = _join_tokens(restored_tokens(batch[rows])).to_pylist()
                terms = pa.array(map(_extract_terms, texts), pa.list_(pa.string()))
                yield batch[rows].select(["doc_id", "label"]).append_column(
                    "terms", terms
                )

    ngrams = count_ngrams(docs)
    sample = sample_labelled_documents(docs, labels, "toxic", max_training_rows)
    with workspace(docs.sparkSession):
        sample = stored(sample.select(F.col("doc_id").cast("long"), "label", "text"))
        schema = "doc_id long, label boolean, terms array<string>"
        examples = stored(
            with_corrections(sample, ngrams).mapInArrow(extract_batch_terms, schema)
        )
        doc_terms = examples.select("doc_id", "label", F.explode("terms").alias("term"))
        features = doc_terms.join(
            F.broadcast(_select_predictive_terms(examples, doc_terms, max_terms)),
            "term",
        )
        labels_by_doc = dict(sorted(examples.select("doc_id", "label").collect()))
        return ToxicityModel(
            ngrams,
            _fit_noisy_or(features.select("term", "doc_id").toArrow(), labels_by_doc),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = False
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and, if `with_text`, the `restored` text for each row.

    The score depends only on the row's full text. Null or empty text gets the minimum score. Rows
    with null or duplicate ids are each scored. Other columns are ignored, and empty input returns
    no rows.
    """
    classifier = model.classifier

    def score_batches(batches):
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], SCORING_CHUNK_BYTES):
                tokens = restored_tokens(batch[rows])
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "score": classifier.scores(tokens),
                }
                if with_text:
                    columns["restored"] = _join_tokens(tokens)
                yield pa.record_batch(columns)

    schema = "doc_id long, score double" + (", restored string" if with_text else "")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = with_corrections(
        texts, model.ngrams, "" if with_text else classifier.any_term
    )
    return stored(texts.mapInArrow(score_batches, schema))


def _join_tokens(tokens: pa.ListArray) -> pa.Array:
    return pc.binary_join(tokens.cast(pa.list_(pa.string())), " ")


def _extract_terms(text: str) -> set[str]:
    words = {f"{word} " for word in _WORD_PATTERN.findall(text)}
    return {word[:n] for word in words for n in TERM_LENGTHS}


def _select_predictive_terms(
    examples: DataFrame, doc_terms: DataFrame, max_terms: int
) -> DataFrame:
    """Select the top terms that occur mostly in toxic documents and pass a likelihood-ratio test."""
    n_terms = F.size("terms")
    share_df = examples.agg(
        F.try_divide(F.sum(F.when(F.col("label"), n_terms)), F.sum(n_terms))
    )
    toxic_share = share_df.first()[0] or 0.0

    def log_likelihood_ratio(count: Column, expected_share: float) -> Column:
        return F.zeroifnull(
            count * F.log(F.try_divide(count, F.count("*") * expected_share))
        )

    n_toxic = F.count_if("label")
    n_clean = F.count_if(~F.col("label"))
    strength = log_likelihood_ratio(n_toxic, toxic_share) + log_likelihood_ratio(
        n_clean, 1 - toxic_share
    )
    return (
        doc_terms.groupBy("term")
        .agg(F.when(n_toxic > n_clean, strength).alias("strength"))
        .filter(F.col("strength") >= MIN_EVIDENCE)
        .orderBy(F.desc("strength"), "term")
        .limit(max_terms)
    )


def _fit_noisy_or(doc_terms: pa.Table, labels_by_doc: Mapping[int, bool]) -> NoisyOr:
    """Fit the per-term and baseline probabilities by expectation-maximization (EM).

    Each iteration distributes responsibility for a toxic document among its terms. Every term is
    smoothed with a pseudo-count of one clean document, so a rare term never reaches probability 1.
    """
    doc_terms = doc_terms.sort_by([("term", "ascending"), ("doc_id", "ascending")])
    encoded_terms = doc_terms["term"].combine_chunks().dictionary_encode()
    vocabulary = encoded_terms.dictionary.to_pylist()
    term_ids = encoded_terms.indices.to_numpy()
    doc_indices = np.searchsorted(list(labels_by_doc), doc_terms["doc_id"].to_numpy())
    is_toxic = np.array(list(labels_by_doc.values()), float)

    probs = np.full(len(vocabulary), 0.3)
    base_prob = 0.01
    for _ in range(MAX_STEPS):
        clean_probs = np.exp(
            np.bincount(doc_indices, np.log1p(-probs[term_ids]), len(is_toxic))
        )
        doc_weights = is_toxic / (1 - (1 - base_prob) * clean_probs)
        previous_probs = probs
        probs = (
            probs
            * np.bincount(term_ids, doc_weights[doc_indices])
            / (np.bincount(term_ids) + 1)
        )
        base_prob = (base_prob * doc_weights.sum() + 0.1) / (len(is_toxic) + 1)
        if np.abs(probs - previous_probs).max(initial=0) < 1e-3:
            return NoisyOr(dict(zip(vocabulary, probs.tolist())), float(base_prob))
    raise ArithmeticError(f"The terms' chances did not settle in {MAX_STEPS} steps")
