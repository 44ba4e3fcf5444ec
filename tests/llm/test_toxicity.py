import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import deobfuscation, restoration
from marketlake.llm.character_model import (
    NGRAM_ORDER,
    WORD_START,
    CharacterModel,
    count_ngrams,
)
from marketlake.llm.deobfuscation import restore_tokens, split_tokens
from marketlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]


def highest_order_ngrams(text: str) -> list[str]:
    words = [f"{WORD_START}{word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        word[i : i + NGRAM_ORDER]
        for word in words
        for i in range(len(word) - NGRAM_ORDER + 1)
    ]


def restore_spelling(text: str, char_model: CharacterModel) -> str:
    return " ".join(
        restore_tokens(split_tokens(pa.array([text]))[0].as_py(), char_model)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)

    def build_text(i: int) -> str:
        inserted_words = (
            rng.sample(INSULTS, 2) if i % 4 == 0 else ["a", "good", "letter"]
        )
        return " ".join([generate_text(i, 20), *inserted_words, generate_text(-i, 20)])

    docs = create_documents_df(
        spark, [(i, build_text(i)) for i in range(400)] + edge_case_rows()
    )
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (1, 1),
        (None, 1),
        (2, None),
        (9001, 0),
    ]
    return train_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def spelling(model):
    """Build a character model by collecting all n-gram counts. Only feasible for a small corpus."""
    return CharacterModel(model.ngrams.toArrow())


@pytest.mark.parametrize(
    "disguised, meant",
    [
        ("1d10t", "idiot"),
        ("$TUP!D,", "stupid,"),
        ("wor7h1e$$", "worthless"),
        ("f00l!!", "fool!!"),
        ("looooserrr", "loser"),
        ("fooooool", "fool"),
        ("stuupid", "stupid"),
        ("i.d.i.o.t", "idiot"),
        ("id*ot", "idiot"),
        ("bade a l 0 s e r kilo", "bade a loser kilo"),
        ("s t u p i d f o o l", "stupid fool"),
    ],
)
def test_unseen_obfuscations_are_restored_and_classified_as_toxic(
    model, spelling, disguised, meant
):
    assert restore_spelling(disguised, spelling) == meant
    assert (
        model.classifier.score(disguised.lower()) < model.classifier.score(meant) > 0.5
    )


def test_plain_words_numbers_and_punctuation_are_unchanged(spelling):
    text = "a good letter, 2024! bade-kilo 3.14 $5 *** muna. * * * a"
    assert restore_spelling(text, spelling) == text


@pytest.mark.parametrize(
    "token", ["*1*1*", "*.*.*.*t", "w*r*h*e*s", "1*1*7", "b*-*e|o"]
)
def test_decoding_finds_minimum_cost_path(spelling, token):
    costs = {}
    for path in product(*deobfuscation._build_lattice(f"{token}a")):
        text = "".join(candidate for candidate, _ in path)
        cost = sum(cost for _, cost in path) + sum(
            map(spelling.cost, highest_order_ngrams(text))
        )
        costs[text[:-1]] = min(cost, costs.get(text[:-1], cost))
    assert costs[restore_spelling(f"{token}a", spelling)] == pytest.approx(
        min(costs.values())
    )


def test_unseen_documents_are_classified_using_full_text(spark, model):
    toxic_rows = [
        (1, f"{generate_text(777, 57_000)} you l0ser"),
        (None, "Worthless 1diot"),
        (2, "4" * 9999 + " fool"),
    ]
    non_toxic_rows = edge_case_rows() + [
        (3, generate_text(778, 50)),
        (4, "b4" * 20_000),
    ]
    scores = score_toxicity(
        create_documents_df(spark, toxic_rows + non_toxic_rows), model
    )
    predictions = scores.select(
        "doc_id", F.col("score") >= 0.5, F.col("score").between(0, 1)
    )
    expected = [
        (row[0], row in toxic_rows, True) for row in toxic_rows + non_toxic_rows
    ]
    assert sorted(count_rows(predictions).elements(), key=str) == sorted(
        expected, key=str
    )


def test_decoding_with_per_block_counts_matches_full_model(
    spark, model, spelling, at_scale, monkeypatch
):
    monkeypatch.setattr(restoration, "BLOCK_BYTES", 40)
    rng = random.Random(9)
    leet_map = dict(zip("aeilost", "43!10$7"))

    def obfuscate(text: str) -> str:
        return "".join(
            rng.choice([*c * 9, c * 2, f"{c}.", "*", leet_map.get(c, c)]) for c in text
        )

    texts = [
        "x y",
        "z I d",
        "i o t",
        "s c u m  f o o l!",
        "",
        "unfool foolish",
        "* " * 300 + "a",
    ]
    texts += [
        obfuscate(f"{generate_text(i, 4)} {rng.choice(INSULTS)}") for i in range(80)
    ] + ["f00l"] * 60
    docs = create_documents_df(spark, enumerate(texts))
    restored_texts = [restore_spelling(text, spelling) for text in texts]
    expected = [
        (i, model.classifier.score(text), text) for i, text in enumerate(restored_texts)
    ]
    assert count_rows(score_toxicity(docs, model, with_text=True)) == Counter(expected)
    assert count_rows(score_toxicity(docs, model)) == Counter(
        row[:2] for row in expected
    )


def test_every_ngram_of_every_word_is_counted(spark):
    texts = ["Ab, ab\nab"] * 8 + ["xyz", generate_text(1, 200)]
    ngram_counts = Counter(
        ngram[i:]
        for ngram in highest_order_ngrams(" ".join(texts))
        for i in range(NGRAM_ORDER)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    assert count_rows(
        count_ngrams(create_documents_df(spark, enumerate([*texts, None])))
    ) == Counter(
        (ngram, ngram_counts[ngram], context_counts[ngram])
        for ngram in ngram_counts | context_counts
    )


def test_model_trained_on_empty_tables_predicts_non_toxic(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity_model(create_documents_df(spark, []), labels)
    assert (
        score_toxicity(create_documents_df(spark, [(1, "1d10t")]), model).first().score
        < 0.5
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
