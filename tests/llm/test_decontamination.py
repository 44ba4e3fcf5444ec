import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from marketlake.llm import decontamination
from marketlake.llm.decontamination import ContainmentSearch, signature_length
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    replace_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    rows, items, threshold: float, min_common_shingles: int = 4
) -> Counter:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    @cache
    def get_shingles(text: str | None, width: int) -> set:
        words = tokenize(text)
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    def count_common_shingles(item: str, text: str | None) -> int:
        width = min(len(tokenize(item)), 5)
        return len(get_shingles(item, width) & get_shingles(text, width))

    def containment(item: str, text: str | None) -> float:
        return count_common_shingles(item, text) / count_common_shingles(item, item)

    return Counter(
        (doc_id, item_id, containment(item, text))
        for doc_id, text in set(rows)
        for item_id, item in set(items)
        if tokenize(item)
        if containment(item, text) >= threshold
        or count_common_shingles(item, text) >= min_common_shingles
    )


@pytest.mark.parametrize(
    "size, n_common", [(8, 2), (64, 5), (1024, 30), (1024, 256), (4096, 400)]
)
def test_signature_length_bounds_false_negative_rate(size, n_common):
    length = signature_length(size, n_common, 1e-6)
    assert math.comb(size - n_common, length) / math.comb(size, length) <= 1e-6
    assert length <= min(size, 14 * size / n_common + 1)


@pytest.mark.parametrize(
    "sizes, max_broadcast",
    [([5, 6, 9, 14, 37, 300], 10**6), ([150, 700], 0), ([1, 2, 3, 4, 20], 10**6)],
)
def test_exact_edited_and_partial_leaks_match_brute_force(
    spark, at_scale, monkeypatch, sizes, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(8)
    items = [(size, generate_text(-size, size)) for size in sizes]

    def make_contaminated_text(i: int) -> str:
        size, item = rng.choice(items)
        leak = replace_words(item, rng.sample(range(size), rng.randint(0, size // 5)))
        return f"{generate_text(1000 + i, rng.choice([0, 30, 2000]))} {leak.title().replace(' ', ', ')}."

    rows = [(i, make_contaminated_text(i)) for i in range(90)] + [
        (90, f"{generate_text(90_000, 57_000)} {items[0][1]}")
    ]
    result = ContainmentSearch().leaks(
        create_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert count_rows(result) == brute_force_contamination(rows, items, 0.5)


def test_flags_eight_word_overlap_with_long_item_but_not_seven(spark):
    words = generate_text(3000, 3000).split()

    def make_text_with_excerpt(i: int, n_words: int) -> str:
        return f"{generate_text(i, 900)} quote {' '.join(words[70 * i :][:n_words])} unquote"

    docs = create_documents_df(
        spark, [(i, make_text_with_excerpt(i, 8 if i < 20 else 7)) for i in range(40)]
    )
    result = ContainmentSearch().leaks(
        docs, spark.createDataFrame([(1, " ".join(words))], ITEMS_SCHEMA)
    )
    assert count_rows(result) == Counter((i, 1, 4 / 2996) for i in range(20))


def test_handles_edge_case_documents_and_items(spark):
    leak = generate_text(9005, 20)
    items = [(1, leak)] * 2 + [
        (None, generate_text(9004, 9)),
        (2, generate_text(9007, 9)),
        (3, None),
        (4, "?!"),
    ]
    items = spark.createDataFrame([*items, (5, generate_text(9006, 2))], ITEMS_SCHEMA)
    docs = create_documents_df(spark, edge_case_rows())
    search = ContainmentSearch()
    contaminated_texts = {generate_text(seed, 70) for seed in (9004, 9005, 9006, 9007)}

    assert count_rows(search.report(docs, items)) == Counter(
        (doc_id, *[text in contaminated_texts] * 3) for doc_id, text in edge_case_rows()
    )
    clean_docs = search.drop_contaminated(docs, items)
    assert count_rows(clean_docs, "doc_id", "text") == Counter(
        r for r in edge_case_rows() if r[1] not in contaminated_texts
    )
    assert_extra_columns_preserved(clean_docs)


def test_handles_empty_inputs(spark):
    search = ContainmentSearch()
    rows = [(1, generate_text(1, 9))]
    report = search.report(
        create_documents_df(spark, rows), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert count_rows(report) == {(1, False, 0, 0.0): 1}
    assert search.report(
        create_documents_df(spark, []), spark.createDataFrame(rows, ITEMS_SCHEMA)
    ).isEmpty()
