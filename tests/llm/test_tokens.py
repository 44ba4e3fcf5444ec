import json
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlake.llm import token_counts
from marketlake.llm.encoders import Encoder, pack_ids
from marketlake.llm.token_counts import TokenCountCache
from tests.llm.corpora import (
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

EDGE_CASE_CHARS = [*"  \n\n\t\r.,!'<|>aZé1ßİΣǅ字😀\x1c\x85\xa0\u0301\u2003\u3000"]
EDGE_CASE_CHARS += ["'s", "'ll", "word", "x" * 70, "<|endoftext|>", "<|startoftext|>"]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@cache
def both(name: str) -> tuple[Encoder, Tokenizer]:
    encoder = Encoder.from_file(name)
    return encoder, Tokenizer.from_buffer(encoder.content)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(batch=st.lists(text_strategy, max_size=8))
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_reference_tokenizer(name, batch):
    encoded = both(name)[0].encode(pa.array(["skipped", *batch])[1:]).to_pylist()
    assert encoded == [pack_ids(reference_token_ids(name, text)) for text in batch]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_all_edge_case_triples_match_reference_tokenizer(name):
    batch = sorted(
        {
            a + b + c
            for a in EDGE_CASE_CHARS
            for b in EDGE_CASE_CHARS
            for c in EDGE_CASE_CHARS
        }
    )
    encoded = both(name)[0].encode(pa.array(batch)).to_pylist()
    assert encoded == [pack_ids(reference_token_ids(name, text)) for text in batch]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(both("byte_bpe_50k.json")[0].content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("one.\ntwo").ids
    encoder = Encoder("tokenizers", json.dumps(config).encode())
    assert encoder.encode(pa.array(["one.\ntwo"])).to_pylist() == [pack_ids(expected)]


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_only_distinct_misses_are_added_to_the_cache(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(token_counts, "MAX_BROADCAST_MISSES", max_broadcast)
    name = "byte_bpe_50k.json"
    token_cache = TokenCountCache(spark, str(tmp_path), both(name)[0])
    initial_rows = edge_case_rows() + [
        (i, "a text with many copies") for i in range(30)
    ]
    new_rows = [
        (50, "something new <|endoftext|>"),
        (51, "something new <|endoftext|>"),
    ]

    def build_expected(rows, was_cached: bool) -> Counter:
        return Counter(
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(name, text)),
                was_cached,
            )
            for doc_id, text in rows
        )

    assert count_rows(
        token_cache.count_tokens(create_documents_df(spark, initial_rows))
    ) == build_expected(initial_rows, False)
    second_run_df = token_cache.count_tokens(
        create_documents_df(spark, initial_rows + new_rows)
    )
    assert count_rows(second_run_df) == build_expected(
        initial_rows, True
    ) + build_expected(new_rows, False)
    assert token_cache.entries().count() == len(
        {text or "" for _, text in initial_rows + new_rows}
    )


def test_cache_is_keyed_by_tokenizer_and_normalized_content(
    spark, tmp_path, tokenizer_dir
):
    text = generate_text(1, 30)
    docs = create_documents_df(spark, [(1, text), (2, f"  {text} ")])
    TokenCountCache(spark, str(tmp_path), both("byte_bpe_50k.json")[0]).count_tokens(
        docs
    )

    token_cache = TokenCountCache(
        spark, str(tmp_path), Encoder.from_file("piece_bpe_32k.model")
    )
    model_file = str(Path(tokenizer_dir) / "piece_bpe_32k.model")
    n_tokens = len(SentencePieceProcessor(model_file=model_file).encode(text))
    result = token_cache.count_tokens(docs, normalize=F.trim)
    assert count_rows(result, "n_tokens", "was_cached") == {(n_tokens, False): 2}
    assert token_cache.count_tokens(create_documents_df(spark, [])).isEmpty()
    assert token_cache.entries().count() == 1
