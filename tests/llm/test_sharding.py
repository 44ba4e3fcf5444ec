import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketlake.llm.sharding import shard_manifest, write_shards
from tests.llm.corpora import (
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
)


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


def test_grid_of_equal_sized_documents_is_sharded_by_quadrant(spark):
    docs = create_documents_df(spark, [(i, f"{i:03}") for i in range(64)])
    doc_id = F.col("doc_id")
    docs = docs.withColumns({"x": doc_id % 8, "y": F.floor(doc_id / 8).cast("string")})
    shards = group_by_shard(shard_manifest(docs, ["x", "y"], target_bytes=64).collect())
    quadrants = [
        {(row.doc_id % 8 // 4, row.doc_id // 32) for row in shards[n]} for n in range(4)
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def test_shards_are_balanced_under_skew_and_colocate_small_duplicate_groups(spark):
    rows = [(i, generate_text(i // 2, 5 + i // 2 % 9)) for i in range(800)]
    rows += [(1000 + i, generate_text(-1, 9)) for i in range(400)] + edge_case_rows()[
        :-1
    ]
    source = F.when(F.col("doc_id") % 3 == 0, "hot").when(
        F.col("doc_id") % 5 > 0, F.hex("doc_id")
    )
    docs = create_documents_df(spark, rows).withColumns(
        {"source": source, "n": F.length("text")}
    )
    manifest = shard_manifest(docs, ["source", "n"], n_shards=5).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    shards = group_by_shard(manifest)
    mean_shard_size = sum(row.size for row in manifest) / 5
    assert sorted(shards) == [0, 1, 2, 3, 4]
    for shard_rows in shards.values():
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size)
            < 0.05 * mean_shard_size
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    shard_by_doc_id = {row.doc_id: row.shard for row in manifest}
    assert all(shard_by_doc_id[i] == shard_by_doc_id[i + 1] for i in range(0, 800, 2))


def test_write_shards_preserves_edge_case_rows_and_all_columns(spark, tmp_path):
    docs = create_documents_df(spark, edge_case_rows())
    write_shards(docs, str(tmp_path / "out"), ["size", "doc_id"], n_shards=2)
    assert count_rows(
        spark.read.parquet(str(tmp_path / "out")).drop("shard")
    ) == count_rows(docs)


def test_empty_table_produces_empty_manifest(spark):
    assert shard_manifest(
        create_documents_df(spark, []), ["doc_id"], n_shards=2
    ).isEmpty()
