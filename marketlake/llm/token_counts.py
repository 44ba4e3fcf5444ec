"""Cached token counting, so each distinct text is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import text_or_empty
from marketlake.llm.encoders import ID_BYTES, CHUNK_BYTES, Encoder
from marketlake.llm.per_worker import WorkerCachedBroadcast
from marketlake.llm.ragged import iter_chunk_slices
from marketlake.llm.shuffles import stored
from marketlake.operators.joins import lookup_join, disable_broadcast
from marketlake.sources import files

# Broadcast up to this many cache-miss digests to avoid shuffling texts that are already cached.
MAX_BROADCAST_MISSES = 1_000_000


class TokenCountCache:
    """Parquet cache of token counts under `<folder>/tokenizer=<digest>`, keyed by content SHA-256.

    The cache is append-only. Concurrent or interrupted runs may write duplicate entries, which are
    harmless.
    """

    def __init__(self, spark: SparkSession, folder: str, encoder: Encoder):
        self._spark = spark
        self._encoder = encoder
        self._folder = f"{folder.rstrip('/')}/tokenizer={encoder.digest}"

    def entries(self) -> DataFrame:
        """Return all cached (`digest`, `n_tokens`) rows for this tokenizer version."""
        schema = "digest binary, n_tokens long"
        if not files.exists(self._spark, self._folder):
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(self._folder)

    def count_tokens(
        self, docs: DataFrame, normalize: Callable[[Column], Column] = lambda text: text
    ) -> DataFrame:
        """Return `doc_id`, `n_bytes`, `n_tokens` and the `was_cached` flag for each row.

        Tokens are counted on the full text after `normalize`, with null treated as empty. Texts
        with the same normalized content share a cache entry. Only distinct cache misses are
        tokenized, and their counts are appended to the cache.

        Empty text has 0 tokens, and long text is never truncated. Rows with null or duplicate ids
        each get a count. Other columns are ignored, and empty input returns no rows.
        """
        content = normalize(text_or_empty()).alias("content")
        digest = F.unhex(F.sha2(content, 256)).alias("digest")
        n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
        doc_digests = stored(docs.select("doc_id", n_bytes, digest))

        lookups = (
            doc_digests.select("digest")
            .distinct()
            .join(self.entries(), "digest", "left")
        )
        cached_counts = stored(
            lookups.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        counts = cached_counts.dropna().withColumn("was_cached", F.lit(True))
        misses = cached_counts.filter(F.isnull("n_tokens")).select("digest")
        if n_misses := misses.count():
            contents = docs.select(digest, content)
            if n_misses <= MAX_BROADCAST_MISSES and not counts.isEmpty():
                contents = contents.join(F.broadcast(misses), "digest", "left_semi")
            new_entries = self._encode_and_add(contents, misses)
            counts = counts.union(new_entries.withColumn("was_cached", F.lit(False)))
        doc_counts = lookup_join(doc_digests, counts, ["digest"], spread_by="doc_id")
        return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")

    def _encode_and_add(self, contents: DataFrame, misses: DataFrame) -> DataFrame:
        encoder = WorkerCachedBroadcast(self._spark, self._encoder)

        @F.arrow_udf("long")
        def count_tokens_udf(texts: pa.Array) -> pa.Array:
            token_ids = (
                encoder.value.encode(texts[rows])
                for rows in iter_chunk_slices(texts, CHUNK_BYTES)
            )
            byte_lengths = pa.chunked_array(
                map(pc.binary_length, token_ids), pa.int64()
            )
            return pc.divide(byte_lengths.combine_chunks(), ID_BYTES)

        # Each task deduplicates locally before the shuffle, and the join reuses that shuffle.
        uncached = contents.dropDuplicates(["digest"]).join(
            disable_broadcast(misses), "digest"
        )
        new_entries = stored(
            uncached.select("digest", count_tokens_udf("content").alias("n_tokens"))
        )
        new_entries.write.mode("append").parquet(self._folder)
        return new_entries
