import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm.decision_list import Condition, DecisionList, learn_decision_list
from marketlake.llm.quality import (
    evaluate_quality,
    drop_low_quality_documents,
    learn_quality_rules,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )
    return doc_id, *counts, base_failed, not base_failed, None


def test_metrics_and_base_rules_match_brute_force(spark):
    rng = random.Random(6)
    fragments = [*"ab😀#<\n\n  \t\r\x0b\xa0", " a b "]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts += [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 1), "", 1),
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    result = evaluate_quality(create_documents_df(spark, rows), DecisionList())
    assert count_rows(result) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )


def test_learns_compact_decision_list_from_noisy_labels():
    def ground_truth(features):
        return (features["x"] > 0.8) | ((features["y"] > 0.6) & (features["z"] <= 0.3))

    rng = np.random.default_rng(7)
    train, held_out = (dict(zip("xyzw", rng.random((4, 3000)))) for _ in range(2))
    rules = learn_decision_list(
        train, ground_truth(train) ^ (rng.random(3000) < 0.03)
    ).rules
    rule_masks = [
        np.all([condition.holds(held_out) for condition in rule], axis=0)
        for rule in rules
    ]
    predictions = np.any(rule_masks, axis=0)
    assert (predictions == ground_truth(held_out)).mean() > 0.98
    assert sum(map(len, rules)) <= 6


def test_first_matching_rule_takes_precedence(spark):
    lower_bound = Condition("x", True, 0.5)
    upper_bound = Condition("x", False, 1.5)
    matched_rule = DecisionList(
        ((lower_bound, upper_bound), (lower_bound,))
    ).first_match({"x": F.col("id")})
    actual = [row[0] for row in spark.range(3).select(matched_rule).collect()]
    assert actual == [None, "x > 0.5 and x <= 1.5", "x > 0.5"]


def test_learned_rules_generalize_to_unlabelled_documents(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " 404 | ")]
    rows = [(i, transforms[i % 4](generate_text(i, 60 + i % 7))) for i in range(200)]
    labels = [(i, int(i % 4 < 2)) for i in range(100)] + [
        (0, 0),
        (None, 0),
        (1, None),
        (9001, 1),
    ]
    docs = create_documents_df(spark, rows + edge_case_rows())
    rules = learn_quality_rules(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    filtered_df = drop_low_quality_documents(docs, rules)
    expected = [row for row in rows if row[0] % 4 < 2] + [
        r for r in edge_case_rows() if brute_force_quality_metrics(*r)[-2]
    ]
    assert count_rows(filtered_df, "doc_id", "text") == Counter(expected)
    assert_extra_columns_preserved(filtered_df)


def test_empty_tables_produce_no_rules(spark):
    rules = learn_quality_rules(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rules == DecisionList()
    assert evaluate_quality(create_documents_df(spark, []), rules).isEmpty()
