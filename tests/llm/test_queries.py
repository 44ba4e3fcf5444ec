"""Validate queries on the sample tables against reference SQL or ground-truth labels."""

import pytest

from marketlake.llm import queries
from tests.compare import assert_matches_sql
from tests.llm.corpora import count_rows


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)


def test_quality_metrics_match_reference_sql_and_verdicts_match_labels(
    spark, sample_dir
):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts.drop("kept", "rejected_by"), queries.quality_verdicts, sample_dir
    )
    labelled_df = verdicts.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        > 0.98 * confusion_matrix.total()
    )


def test_toxicity_model_generalizes_to_held_out_documents(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = scores.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = count_rows(labelled_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.02 * confusion_matrix[0, 0]
