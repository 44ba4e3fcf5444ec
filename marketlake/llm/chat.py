"""Format conversations as training text with a loss mask, and parse that text back into turns.

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Consecutive turns with the same role are merged into a block. Every marker starts with `<|`, which
is escaped as `<\\|` in message text; any backslashes already in that position gain one more. This
prevents marker injection, leaves all other text unchanged, and makes the round trip lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import with_pushdown_barrier, let, text_or_empty
from marketlake.llm.shuffles import stored
from marketlake.operators.joins import lookup_join
from marketlake.operators.ordered import SplitWindow

START_MARKER = "<|im_start|>"
TURN_SEPARATOR = "<|im_sep|>"
END_MARKER = "<|im_end|>\n"
NEWLINE_IN_ROLE = "<|newline|>"

MAX_PART_BYTES = 1 << 20

# Fixed overhead added to each turn's size, which also bounds the number of turns in a part.
TURN_BYTES = 256

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as (`conv_id`, `part`, `text`, `loss_spans`).

    Each span gives the `start` and `length`, in code points, of a `trained_role` message. A
    conversation becomes one row with part 0. If it exceeds `max_part_bytes`, it is split at turn
    boundaries into parts of about that size, numbered in ascending order, so that no task has to
    hold the whole conversation in memory.

    Turns are sorted by number (nulls last), then by role and text; duplicates are kept. A null role
    or text is treated as empty, and rows with a null `conv_id` form one conversation. A message is
    never split. Other columns are ignored, and empty input returns no rows.
    """
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = (
        _with_part(turns, max_part_bytes)
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
    )
    segments = _segments(_merge_blocks(F.col("turns")), trained_role)
    parts = parts.select(
        "conversation.conv_id", "part", with_pushdown_barrier(segments).alias("all")
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join("all.text", "").alias("text"),
        _loss_spans(F.col("all")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_block(block: Column) -> Column:
        return let(
            F.split(F.substr(block, F.lit(len(START_MARKER) + 1)), "\n", 2), split_block
        )

    def split_block(role_and_body: Column) -> Column:
        role = _unescape(
            F.replace(role_and_body[0], F.lit(NEWLINE_IN_ROLE), F.lit("\n"))
        )
        return F.transform(
            F.split(role_and_body[1], re.escape(TURN_SEPARATOR)),
            lambda message: F.struct(
                role.alias("role"), _unescape(message).alias("text")
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(text, re.escape(END_MARKER)), ""), parse_block
        )
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(F.substring(text, span["start"] + 1, span["length"])),
    )


def _with_part(turns: DataFrame, max_part_bytes: int) -> DataFrame:
    turn_size = (F.octet_length("role") + F.octet_length("text")).cast(
        "long"
    ) + TURN_BYTES
    totals = turns.groupBy("conversation").agg(F.sum(turn_size).alias("total"))
    oversized_keys = stored(
        totals.filter(F.col("total") > max_part_bytes).select("conversation")
    )
    unsplit_turns = turns.withColumn("part", F.lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return unsplit_turns
    window = SplitWindow("conversation", _TURN_ORDER)
    turns_to_split = window.split(
        lookup_join(turns, oversized_keys, ["conversation"], "turn", "left_semi")
    )
    split_turns = window.sum_before(turns_to_split, turn_size, "before").select(
        *turns.columns, F.floor(F.col("before") / max_part_bytes).alias("part")
    )
    return lookup_join(
        unsplit_turns, oversized_keys, ["conversation"], "turn", "left_anti"
    ).unionByName(split_turns)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _merge_blocks(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        last_block = F.try_element_at(blocks, F.lit(-1))
        merged_block = make_block(F.array_append(last_block["texts"], turn["text"]))
        with_merged_block = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), merged_block
        )
        with_new_block = F.array_append(blocks, make_block(F.array(turn["text"])))
        return F.when(last_block["role"] == turn["role"], with_merged_block).otherwise(
            with_new_block
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _segments(blocks: Column, trained_role: str) -> Column:
    """Flatten blocks into ordered markers and escaped texts, flagging those included in the loss."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_block(block: Column) -> Column:
        role = F.replace(_escape(block["role"]), F.lit("\n"), F.lit(NEWLINE_IN_ROLE))
        header = F.concat(F.lit(START_MARKER), role, F.lit("\n"))

        def render_turn(text: Column, index: Column) -> Column:
            marker = F.when(index == 0, header).otherwise(TURN_SEPARATOR)
            return F.array(
                make_segment(marker),
                make_segment(_escape(text), block["role"] == trained_role),
            )

        return F.array_append(
            F.flatten(F.transform(block["texts"], render_turn)),
            make_segment(F.lit(END_MARKER)),
        )

    return F.flatten(F.transform(blocks, render_block))


def _loss_spans(segments: Column) -> Column:
    def make_state(end: Column, spans: Column) -> Column:
        return F.struct(end.alias("end"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["end"].alias("start"), length.alias("length"))
        spans = F.when(segment["trained"], F.array_append(acc["spans"], span))
        return make_state(acc["end"] + length, spans.otherwise(acc["spans"]))

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start:int,length:int>>")
    )
    return F.aggregate(segments, initial_state, add_segment, lambda acc: acc["spans"])
