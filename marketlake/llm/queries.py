"""Queries that run each operator on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontamination import ContainmentSearch
from marketlake.llm.encoders import Encoder
from marketlake.llm.line_dedup import dedup_lines
from marketlake.llm.minhash import MinHashScheme
from marketlake.llm.near_dedup import near_duplicate_groups
from marketlake.llm.packing import tokenize_into_pieces, pack_pieces
from marketlake.llm.quality import evaluate_quality, learn_quality_rules
from marketlake.llm.sharding import shard_manifest
from marketlake.llm.suffix_dedup import remove_repeated_substrings
from marketlake.llm.token_counts import TokenCountCache
from marketlake.llm.toxicity import score_toxicity, train_toxicity_model
from marketlake.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight evenly sized shards, clustered by language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    return shard_manifest(docs, ["lang", "source", "n_chars"], n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document's text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a fresh cache, flagging those over 1,024 tokens."""
    cache = TokenCountCache(
        spark, new_scratch_path(spark), Encoder.from_file(COUNTING_TOKENIZER)
    )
    counts = cache.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.drop("was_cached").withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 200-byte substrings."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), 200, keep_first=False
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, Encoder.from_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using an 85% similarity threshold on five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashScheme(percent=85))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least four, or half, of a benchmark item's shingles."""
    docs = read_table(spark, data_dir, "documents")
    return ContainmentSearch().report(docs, read_table(spark, data_dir, "benchmark"))
