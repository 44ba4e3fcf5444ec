import random
from collections import Counter
from os.path import commonprefix

from marketlake.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = "doc_id", "text", "n_lines_removed"


def is_within_one_edit(a: str, b: str) -> bool:
    prefix_len = len(commonprefix([a, b]))
    return any(
        a[prefix_len + i :] == b[prefix_len + j :] for i in (0, 1) for j in (0, 1)
    )


def brute_force_line_dedup(rows, min_fuzzy_chars: int) -> Counter:
    def is_duplicate(a: str, b: str) -> bool:
        return (
            a == b
            or min(len(a), len(b)) >= min_fuzzy_chars
            and is_within_one_edit(a, b)
        )

    seen_lines, result = [], Counter()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines += [line] if line.strip() else []
        result[
            doc_id,
            "\n".join(retained_lines),
            text.count("\n") + 1 - len(retained_lines),
        ] += 1
    return result


def test_randomly_edited_lines_of_varying_length_match_brute_force(spark, at_scale):
    rng = random.Random(1)

    def apply_random_edits(line: str) -> str:
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", "é", "😀", "b"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    lengths = [*range(70), 95, 96, 255, 256, 400]
    lines = [
        apply_random_edits(generate_text(n, 80)[:n]) for n in lengths for _ in range(8)
    ]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i::100])) for i in range(100)]
    result = dedup_lines(create_documents_df(spark, rows), min_fuzzy_chars=6)
    assert count_rows(result, *RESULT_COLUMNS) == brute_force_line_dedup(rows, 6)


def test_removes_boilerplate_lines_within_one_edit_of_any_earlier_line(spark):
    template = "Page {} of the collected works\nAll rights reserved."
    rows = [(i, template.format(i)) for i in range(111, 700)]
    assert count_rows(
        dedup_lines(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows, 20)


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    _, long_text = edge_case_rows()[-1]
    one_edit, two_edits = (
        long_text[:300_000] + long_text[300_001:],
        f"{long_text[:300_000]}##{long_text[300_000:]}",
    )
    shared_line_rows = [
        (doc_id, "a line that two documents have") for doc_id in (None, 10_003)
    ]
    rows = [
        *edge_case_rows(),
        (10_001, one_edit),
        (10_002, two_edits),
        *shared_line_rows,
    ]
    result = dedup_lines(create_documents_df(spark, rows))
    expected_extra_rows = [
        (10_001, "", 1),
        (10_002, two_edits, 0),
        (None, "", 1),
        (*shared_line_rows[1], 0),
    ]
    assert count_rows(result, *RESULT_COLUMNS) == Counter(
        [(*row, 0) for row in edge_case_rows()] + expected_extra_rows
    )
    assert_extra_columns_preserved(result)


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()
