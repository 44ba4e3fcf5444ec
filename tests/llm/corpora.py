"""Helpers for building small test corpora. All text here and in the tests is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import collect_rows

SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = "row doc _salt line place gone node size bytes start counts kept score shingles".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé wa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions, prefix: str = "x") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, a duplicate row, a reused ID and a 400,000-character text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (None, generate_text(9004, 70)),
        (None, None),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9007, 70)),
        (9008, "😀 Ǆ\x00\u00a0字 e\u0301"),
        (9009, generate_text(9009, 57_000)),
    ]


def create_documents_df(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that have colliding or dotted names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = [
        F.lit(f"given {name}").alias(name) for name in [*COLLIDING_COLUMNS, "a.b"]
    ]
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df.select(*columns or ["*"])))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    names = [*COLLIDING_COLUMNS, "a.b"]
    assert result.columns[: 2 + len(names)] == ["doc_id", "text", *names]
    assert tuple(result.first()[2 : 2 + len(names)]) == tuple(
        f"given {name}" for name in names
    )
