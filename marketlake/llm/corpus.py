"""Shared conventions and helpers for operators on document tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_RANK = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def document_key() -> Column:
    """Build `doc`, a non-null key that identifies documents and sorts them earliest first.

    Documents sort by `doc_id`, nulls last. Different texts with the same id are distinct documents,
    ordered by text hash. Rows with the same id and text share a key.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    return F.struct(
        rank.alias("rank"), F.xxhash64(text_or_empty()).alias("hash")
    ).alias("doc")


def pack_input_row() -> Column:
    """Pack all input columns into a `row` struct to avoid collisions with intermediate columns."""
    return F.struct("*").alias("row")


def with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the `pack_input_row` struct and add `results`, replacing columns of the same name."""
    input_columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *input_columns, *(value.alias(name) for name, value in results.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown of filters that reference it."""
    return F.explode_outer(F.array(value))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by hash, returning `doc_id`, `text` and a boolean `label`.

    Null ids, null labels and ids with conflicting labels are dropped. If an id has several texts,
    the minimum is used. The sampled labels are broadcast to avoid shuffling `docs`.
    """
    binary_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") == 1).alias("label")
    ).dropna()
    sampled_labels = (
        binary_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter(F.col("label") == F.col("other"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
