"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import has_word, pack_input_row, with_results
from marketlake.llm.decontamination import ContainmentSearch
from marketlake.llm.encoders import Encoder
from marketlake.llm.line_dedup import dedup_lines
from marketlake.llm.minhash import MinHashScheme
from marketlake.llm.near_dedup import drop_near_duplicates
from marketlake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from marketlake.llm.quality import drop_low_quality_documents, learn_quality_rules
from marketlake.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_table,
)
from marketlake.session import build_session
from marketlake.sources.scratch import new_scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels.

    Null and empty texts are dropped. Each row is evaluated independently and in full, whatever its id.
    """
    return drop_low_quality_documents(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line; drop documents that lose all words.

    `n_chars` is updated for changed texts. Null texts, empty texts and duplicate rows are kept.
    """
    input_row = pack_input_row().withField("text", F.lit("")).alias("row")
    cleaned = dedup_lines(docs.select("doc_id", "text", input_row))
    is_changed = F.col("n_lines_removed") > 0
    results = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        results["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return with_results(
        cleaned.filter(~is_changed | has_word(F.col("text"))), **results
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (80% five-word shingle similarity).

    Duplicate rows are reduced to one, null ids sort last, and texts without words match nothing.
    """
    return drop_near_duplicates(docs, MinHashScheme(percent=80, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least four, or half, of a benchmark item's shingles.

    Eight consecutive words form four shingles, so partial quotes left by line dedup still match.
    Null texts are kept.
    """
    return ContainmentSearch().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized document piece, with its `token_ids` and sequence position.

    A null or empty text yields only the end token. Only texts longer than a sequence are split.
    """
    pieces = tokenize_into_pieces(
        docs, Encoder.from_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
