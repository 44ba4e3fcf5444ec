import random

from pyspark.sql import functions as F

from marketlake.llm.chat import format_conversations, extract_loss_texts, parse_turns
from tests.llm.corpora import generate_text

# All conversation turns in these tests are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_STRINGS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<|newline|>",
    *"<|\\\n$😀",
    "assistant",
]


def run_format_conversations(spark, rows, **options):
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    extra_columns = dict.fromkeys(
        ["part", "turns", "conversation", "all"], F.lit("ignored")
    )
    return format_conversations(turns.withColumns(extra_columns), **options)


def parse_conversations(parts) -> dict:
    text, conversations = F.col("text"), {}
    loss_texts = extract_loss_texts(text, F.col("loss_spans"))
    parsed_df = parts.select("conv_id", "part", parse_turns(text), loss_texts)
    for conv_id, _, turns, loss_texts in parsed_df.orderBy("part").collect():
        conversation = conversations.setdefault(conv_id, ([], []))
        conversation[0].extend(map(tuple, turns))
        conversation[1].extend(loss_texts)
    return conversations


def expected_conversations(rows) -> dict:
    conversations = {}
    for conv_id, _, role, text in rows:
        turns, loss_texts = conversations.setdefault(conv_id, ([], []))
        turns.append((role or "", text or ""))
        loss_texts.extend([text or ""] * (role == "assistant"))
    return conversations


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "a <|b"),
        (1, 0, "user", "hi 😀"),
        (1, 1, "user", "C:\\x"),
    ]
    (row,) = run_format_conversations(spark, rows).collect()
    assert row.text == (
        "<|im_start|>user\nhi 😀<|im_sep|>C:\\x<|im_end|>\n"
        "<|im_start|>assistant\na <\\|b<|im_end|>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a <\\|b"
    ]


def test_prevents_special_token_injection_in_text_and_role(spark):
    rng = random.Random(4)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_STRINGS, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant"]
    rows = [
        (
            i // 7,
            i,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(1400)
    ]
    assert parse_conversations(
        run_format_conversations(spark, rng.sample(rows, len(rows)))
    ) == expected_conversations(rows)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "user", "a"),
        (1, None, "assistant", None),
        (None, 5, "assistant", generate_text(1, 200_000)),
        (None, 6, "user", ""),
    ]
    assert parse_conversations(
        run_format_conversations(spark, rows[::-1])
    ) == expected_conversations(rows)
    assert run_format_conversations(spark, []).isEmpty()


def test_splits_large_conversation_into_bounded_parts(spark, at_scale):
    rows = [
        (min(i // 4, 20), i, ["user", "assistant"][i % 3 > 0], f"turn {i}")
        for i in range(500)
    ]
    parts = run_format_conversations(spark, rows, max_part_bytes=5_000)
    assert parts.agg(F.max(F.size(parse_turns(F.col("text"))))).first()[0] < 20
    assert parse_conversations(parts) == expected_conversations(rows)
