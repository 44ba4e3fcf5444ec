import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketlake.llm import near_dedup
from marketlake.llm.minhash import BATCH_HASHES, MinHashScheme
from marketlake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    replace_words,
)


def brute_force_near_dedup(rows, threshold_percent: int) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b)):
            merged = groups[i] | groups[j]
            groups = [
                merged if k in merged else group for k, group in enumerate(groups)
            ]
    group_ids = [
        min({rows[k][0] for k in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_false_negative_rate_at_threshold_is_bounded(percent):
    scheme = MinHashScheme(percent)
    threshold = percent / 100
    n_bands, rows_per_band = scheme.band_shape
    prune_probability = sum(
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        for n, min_matches in zip(
            range(BATCH_HASHES, 999, BATCH_HASHES), scheme.min_matches
        )
        for m in range(min_matches)
    )
    assert (
        1 - threshold**rows_per_band
    ) ** n_bands + prune_probability < 1.5 * scheme.miss_probability


def test_signatures_estimate_similarity_and_prune_only_dissimilar_candidates():
    scheme = MinHashScheme(85)
    text = generate_text(1, 1004)
    texts = [replace_words(text, range(5, 5 + 10 * n, 10)) for n in (0, 16, 50, 99)]
    signatures = np.array(
        [scheme.signature(scheme.shingles(text.encode())) for text in texts]
    )
    estimates = (signatures == signatures[0]).mean(axis=1)
    assert estimates == pytest.approx([1, 920 / 1080, 750 / 1250, 505 / 1495], abs=0.08)
    assert scheme.survivors(signatures[0], signatures, np.arange(4)).tolist() == [0, 1]


def test_near_threshold_and_transitive_duplicates_match_brute_force(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_HASHES", 6_000)
    rng = random.Random(3)
    variants = [generate_text(1, 154)]
    for i in range(150):
        positions = rng.sample(range(154), rng.randint(0, 4))
        variants.append(replace_words(rng.choice(variants[:12]), positions, f"v{i}"))
    words = generate_text(2, 400).split()
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 6)
    ]
    boundary_texts = [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 23),
        generate_text(4, 20),
    ]
    short_texts = ["A b", "a\tB", "a b c", "É", "é"]
    texts = variants[1:] + overlapping_texts + boundary_texts + short_texts
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows() + [(None, overlapping_texts[0])]
    result = near_duplicate_groups(create_documents_df(spark, rows), MinHashScheme(85))
    assert count_rows(result) == brute_force_near_dedup(rows, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    _, long_text = edge_case_rows()[-1]
    duplicates = [
        (10_000, replace_words(long_text, range(0, 57_000, 100))),
        (None, long_text),
    ]
    result = drop_near_duplicates(
        create_documents_df(spark, edge_case_rows() + duplicates)
    )
    assert count_rows(result, "doc_id", "text") == Counter(set(edge_case_rows()))
    assert_extra_columns_preserved(result)


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
