"""Restore obfuscated words across a corpus, using a model too large to fit in a single task.

1. Extract the ambiguous tokens from each text. Each distinct token is decoded only once.
2. Group similar tokens into blocks of bounded size, and join each block to its n-gram counts.
3. Join the few tokens changed by decoding back to the texts that contain them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.character_model import (
    NGRAM_ORDER,
    CharacterModel,
    get_required_ngrams,
)
from marketlake.llm.deobfuscation import (
    may_be_obfuscated,
    get_scored_ngrams,
    restore_tokens,
    split_tokens,
)
from marketlake.llm.ragged import iter_chunk_slices, filter_list_values
from marketlake.llm.shuffles import stored, workspace
from marketlake.operators.joins import lookup_join, disable_broadcast

# Bytes of text that a worker tokenises at once, and that it decodes with one set of n-gram counts.
CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 1 << 17


def with_corrections(
    docs: DataFrame, ngrams: DataFrame, pattern: str = ""
) -> DataFrame:
    """Add `corrections`: the (`token`, `restored`) pairs for each `text`, or null if it has none.

    `docs` must have a `doc_id` and no null texts, and `ngrams` comes from `count_ngrams`. If
    `pattern` is given, only tokens whose original or restored form matches it are included. The
    texts are not shuffled when few of them have corrections.
    """
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    with workspace(docs.sparkSession) as store_result:
        occurrences = stored(_extract_ambiguous_tokens(docs)).select(
            "text_key", F.explode("tokens").alias("token")
        )
        corrections = _changed(
            _build_token_blocks(occurrences.select("token").distinct()), ngrams
        )
        matches_pattern = F.col("token").rlike(pattern) | F.col("restored").rlike(
            pattern
        )
        corrections_by_text = store_result(
            lookup_join(
                occurrences,
                stored(corrections.filter(matches_pattern)),
                ["token"],
                spread_by="text_key",
            )
            .groupBy("text_key")
            .agg(F.collect_set(F.struct("token", "restored")).alias("corrections"))
        )
    return lookup_join(
        docs, corrections_by_text, ["text_key"], "doc_id", how="left"
    ).drop("text_key")


def restored_tokens(rows: pa.RecordBatch) -> pa.ListArray:
    """Return the corrected tokens of a `with_corrections` batch, encoded with one dictionary."""
    tokens = split_tokens(rows["text"])
    originals, replacements = (
        field.cast(pa.string()) for field in rows["corrections"].flatten().flatten()
    )
    vocab = tokens.values.dictionary
    restored_vocab = pc.coalesce(
        replacements.take(pc.index_in(vocab, originals)), vocab
    )
    values = pa.DictionaryArray.from_arrays(tokens.values.indices, restored_vocab)
    return pa.ListArray.from_arrays(tokens.offsets, values)


def _extract_ambiguous_tokens(docs: DataFrame) -> DataFrame:
    def extract_tokens(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                tokens = split_tokens(batch["text"][chunk])
                ambiguous = filter_list_values(
                    tokens, may_be_obfuscated(tokens.values.dictionary)
                )
                keys = batch["text_key"][chunk]
                yield pa.record_batch({"text_key": keys, "tokens": ambiguous})

    return docs.select("text_key", "text").mapInArrow(
        extract_tokens, "text_key long, tokens array<string>"
    )


def _build_token_blocks(tokens: DataFrame) -> DataFrame:
    """Return one row per `block`, with its `tokens` and the `grams` needed to decode them."""

    def split_into_blocks(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["token"], BLOCK_BYTES):
                block = batch["token"][chunk].to_pylist()
                columns = {
                    "tokens": [block],
                    "grams": [list(get_required_ngrams(get_scored_ngrams(block)))],
                }
                schema = pa.schema(dict.fromkeys(columns, pa.list_(pa.string())))
                yield pa.record_batch(columns, schema=schema)

    # Co-locate tokens with similar context around their first ambiguity: they need the same counts.
    first_ambiguous_pos = F.regexp_instr("token", F.lit(r"(.)\1|\P{L}"))
    context = F.substring(
        "token",
        F.greatest(first_ambiguous_pos - NGRAM_ORDER + 1, F.lit(1)),
        2 * NGRAM_ORDER,
    )
    with workspace(tokens.sparkSession) as store_result:
        sorted_tokens = stored(tokens).orderBy(context, F.xxhash64("token"))
        blocks = sorted_tokens.mapInArrow(
            split_into_blocks, "tokens array<string>, grams array<string>"
        )
        # Block ids are non-deterministic, so materialize them before anything depends on them.
        return store_result(blocks.withColumn("block", F.monotonically_increasing_id()))


def _changed(blocks: DataFrame, ngrams: DataFrame) -> DataFrame:
    def decode_block(tokens: pa.Table, counts: pa.Table) -> pa.Table:
        original = tokens["token"].cast(pa.string())
        restored = pa.array(
            restore_tokens(original.to_pylist(), CharacterModel(counts)), pa.string()
        )
        return pa.table({"token": original, "restored": restored}).filter(
            pc.not_equal(original, restored)
        )

    tokens = blocks.select("block", F.explode("tokens").alias("token"))
    required_ngrams = blocks.select(
        F.col("block").alias("asked_by"), F.explode("grams").alias("gram")
    )
    counts = required_ngrams.join(disable_broadcast(ngrams), "gram")
    cogrouped = tokens.groupBy("block").cogroup(counts.groupBy("asked_by"))
    return cogrouped.applyInArrow(decode_block, "token string, restored string")
