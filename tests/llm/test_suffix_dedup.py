import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import suffix_dedup
from marketlake.llm.suffix_arrays import longest_previous_factors
from marketlake.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import count_rows, create_documents_df, edge_case_rows


def brute_force_suffix_dedup(rows, min_length: int, keep_first: bool) -> Counter:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [text[i : i + min_length] for i in range(len(text) - min_length + 1)]
        for _, text in encoded
    ]
    window_counts = Counter(w for doc_windows in windows for w in doc_windows)
    seen = set()
    result = Counter()
    for (doc_id, text), doc_windows in zip(encoded, windows):
        removal_mask = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if window in seen or not keep_first and window_counts[window] > 1:
                removal_mask[start : start + min_length] = True
            seen.add(window)
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask.tolist()))
        result[
            doc_id,
            len(text),
            n_spans,
            np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
        ] += 1
    return result


def run_suffix_dedup(spark, rows, min_length: int, keep_first: bool) -> Counter:
    deduplicated_df = remove_repeated_substrings(
        create_documents_df(spark, rows), min_length, keep_first
    )
    return count_rows(deduplicated_df.withColumn("removed", F.size("removed")))


@given(st.text("ab\0", min_size=4, max_size=60))
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(text):
    suffixes = [text[i : i + 4] for i in range(len(text) - 3)]
    data = np.frombuffer(text.encode(), np.uint8)
    lengths, sources = longest_previous_factors(data, np.arange(len(suffixes)), 4)
    for i, suffix in enumerate(suffixes):
        prefix_lengths = [
            len(commonprefix([suffix, previous])) for previous in suffixes[:i]
        ]
        assert lengths[i] == max(prefix_lengths, default=0)
        assert not lengths[i] or prefix_lengths[sources[i]] == lengths[i]


@pytest.mark.parametrize("keep_first", [True, False])
def test_dense_repeats_and_shared_passage_match_brute_force(
    spark, at_scale, monkeypatch, keep_first
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_STRETCHES", 12)
    rng = random.Random(2)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", [8, 3, 1], k=rng.randint(0, 60)))

    passage = "a passage that half of them share"
    rows = [
        (i, generate_noise() + passage * (i % 2) + generate_noise()) for i in range(300)
    ]
    rows += [(300, "z" * 500), (301, "xy" * 11), (302, "q" * 20), (303, rows[0][1])]
    assert run_suffix_dedup(spark, rows, 20, keep_first) == brute_force_suffix_dedup(
        rows, 20, keep_first
    )


def test_edge_case_rows_and_matches_at_200_byte_threshold(spark):
    long_text = edge_case_rows()[-1][1].replace("é", "e")
    rows = edge_case_rows()[:-1] + [
        (1, long_text),
        (2, f"<{long_text[32_700:32_900]}>"),
        (3, f"<{long_text[:199]}>"),
    ]
    rows += [(4, long_text[5000:5100]), (5, long_text[5100:5200])]
    expected = brute_force_suffix_dedup(rows, 200, keep_first=False)
    assert (2, 202, 1, b"<>") in expected
    assert run_suffix_dedup(spark, rows, 200, keep_first=False) == expected


def test_identical_rows_do_not_self_match_and_null_ids_sort_last(spark):
    rows = [(None, "0123456789"), (1, "0123456789"), (1, "0123456789")]
    assert run_suffix_dedup(spark, rows, 5, True) == {
        (1, 10, 0, b"0123456789"): 2,
        (None, 10, 1, b""): 1,
    }


def test_empty_table_produces_empty_output(spark):
    assert not run_suffix_dedup(spark, [], 200, True)
