from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm.shuffles import stored
from tests.llm.corpora import (
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    replace_words,
)

FOOTER = "Subscribe to our made-up letter today"


def write_tables(spark, data_dir, rows, labels, benchmark_items) -> str:
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path, tokenizer_dir):
    clean_rows = [(i, generate_text(i, 200)) for i in range(20)]
    uppercase_rows = [(i, generate_text(i, 200).upper()) for i in range(20, 30)]
    dirty_rows = [
        (30, f"{generate_text(30, 80)}\n{FOOTER}."),
        (31, f"{FOOTER}!\n{generate_text(31, 80)}"),
        (32, generate_text(0, 200)),
        (33, replace_words(generate_text(1, 200), [50, 150])),
        (34, f"{generate_text(34, 80)} {generate_text(77, 25)}"),
    ]
    labels = [(i, int(i < 20)) for i in range(30)]
    rows = clean_rows + uppercase_rows + dirty_rows + edge_case_rows()
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, generate_text(77, 25))])

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in count_rows(docs, "doc_id")
            - count_rows(output_df, "doc_id")
        }
        docs = output_df
    assert dropped_ids == {
        "quality_rules": {*range(20, 30), 9001, 9002, 9003, 9008, None},
        "line_dedup": {32},
        "near_dedup": {33, 9005},
        "decontamination": {34},
    }
    assert (generate_text(31, 80), len(generate_text(31, 80))) in count_rows(
        docs, "text", "n_chars"
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert count_rows(packed_df.filter("piece = 0"), "doc_id") == count_rows(
        docs, "doc_id"
    )


def test_documents_with_multiline_benchmark_item_are_dropped_after_line_dedup(
    spark, tmp_path
):
    # The benchmark item and the documents are synthetic.
    first_line = generate_text(70, 14)
    middle_line = generate_text(71, 40)
    last_line = generate_text(72, 6)
    item = f"{first_line}\n{middle_line}\n{last_line}"
    rows = [
        (i, f"{generate_text(i, 80)} {item} {generate_text(10 + i, 80)}")
        for i in (1, 2)
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, (3, generate_text(3, 80))], [], [(1, item)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = stored(corpus_pipeline.remove_repeated_lines(spark, docs, data_dir))
    assert f"{first_line}\n{last_line}" in docs.filter("doc_id = 2").first().text
    for _, stage in corpus_pipeline.STAGES[2:-1]:
        docs = stored(stage(spark, docs, data_dir))
    assert count_rows(docs, "doc_id") == {(3,): 1}


def test_line_dedup_preserves_documents_with_no_words(spark):
    docs = create_documents_df(spark, edge_case_rows()[:-1])
    assert count_rows(
        corpus_pipeline.remove_repeated_lines(spark, docs, "")
    ) == count_rows(docs)


def test_pipeline_returns_empty_output_for_empty_tables(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
