from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm.bin_slack import plan_bins
from marketlake.llm.encoders import pack_ids
from marketlake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import both, reference_token_ids

TOKENIZER = "word_bpe_49k.json"


def validate_and_group_sequences(rows, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting they are contiguous and fit `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    return sequences


@given(st.lists(st.integers(1, 20), max_size=9))
@settings(deadline=None)
def test_each_bin_minimizes_slack_given_longest_remaining_item(lengths):
    remaining = Counter(lengths)
    for pattern, n_bins in plan_bins(Counter(lengths), 20):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            subset_sums = (
                longest + sum(subset)
                for n in range(9)
                for subset in combinations(others, n)
            )
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            assert pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_finds_exact_packing_where_best_fit_decreasing_is_suboptimal(spark):
    length = F.lit([5, 4, 4, 3, 2, 2])[(F.col("doc_id") % 6).cast("int")]
    pieces = create_documents_df(spark, [(i, "") for i in range(600)]).withColumn(
        "length", length
    )
    packed = pack_pieces(pieces.withColumn("offset", F.lit("replaced")), 10)
    assert sorted(validate_and_group_sequences(packed.collect(), 10)) == list(
        range(200)
    )
    assert_extra_columns_preserved(packed)


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, tokenizer_dir):
    rows = (
        edge_case_rows()
        + [(i, generate_text(i, i % 40)) for i in range(120)]
        + [(200, "a " * 63)]
    )
    packed = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows), both(TOKENIZER)[0], 64, 0
        ),
        64,
    )
    pieces = packed.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(TOKENIZER, text), 0]
        for start in range(0, len(ids), 64):
            expected[
                doc_id,
                start // 64,
                start,
                len(ids[start : start + 64]),
                pack_ids(ids[start : start + 64]),
            ] += 1
    assert Counter((*piece[:4], bytes(piece.token_ids)) for piece in pieces) == expected
    assert {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    } == {
        sequence_id: b"".join(piece.token_ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_and_group_sequences(
            pieces, 64
        ).items()
    }


def test_handles_empty_input_and_rejects_null_piece_length(spark, tokenizer_dir):
    assert pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, []), both(TOKENIZER)[0], 64, 0),
        64,
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(spark.range(1).select(F.lit(None).cast("int").alias("length")), 64)
