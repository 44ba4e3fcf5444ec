"""Deduplicate lines that match an earlier line exactly or within an edit distance of one.

Two lines are within one edit when deleting at most one character from each, at the same position,
produces the same variant (Bocek, Hunt and Stiller, 2007). Each key is a hash of the variant and
that position. All lines with the same key are within one edit of each other, so each is compared
only with the earliest, which avoids enumerating all pairs.

A line has two variants per character, far too many to shuffle for a whole corpus. Candidates are
therefore narrowed down in stages, none of which introduces false negatives:

1. A single edit leaves one half of a line unchanged, so lines that share neither half are pruned.
2. The remaining lines are hashed with one block removed at a time. A block can contain the edit
   only if the rest of the line matches another line.
3. Variants are generated only for those blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import (
    document_key,
    has_word,
    pack_input_row,
    let,
    text_or_empty,
    with_results,
)
from marketlake.llm.shuffles import stored, with_group_aggregates, workspace
from marketlake.operators.joins import lookup_join, disable_broadcast

# Half lengths are rounded down to a multiple of this, so most lines need only one half length.
HALF_STEP = 8

_DIGEST = ["digest", "digest2"]


def dedup_lines(docs: DataFrame, min_fuzzy_chars: int = 20) -> DataFrame:
    """Remove lines that duplicate an earlier line from each `text`, and add `n_lines_removed`.

    Lines are split on \\n and ordered by `doc_id`, then by line number. A line is removed if any
    earlier input line equals it or differs by one insertion, deletion or substitution. Since one
    character can change the meaning of a short line, fuzzy matching requires both lines to have at
    least `min_fuzzy_chars` characters. Lines with no words are always kept.

    All rows and columns are preserved, except that an existing `n_lines_removed` is overwritten.
    Null and empty texts are unchanged, and a text becomes empty if all its lines are removed. Null
    ids sort last, and rows with the same id and text are treated as one document and get the same
    result. There is no limit on line length.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as persist_result:
        lines = stored(_fingerprint_lines(texts, max(min_fuzzy_chars, 1)))
        candidates = stored(
            _with_line_text(stored(_find_fuzzy_candidates(lines)), texts)
        )
        duplicates = _find_exact_duplicates(lines).union(
            _verify_candidate_pairs(_build_candidate_pairs(candidates), candidates)
        )
        removed_lines = persist_result(
            duplicates.groupBy("place.doc").agg(
                F.collect_set("place.line_no").alias("gone")
            )
        )

    def rebuild_text(all_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "gone"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    text = F.col("row.text").cast("string")
    return with_results(
        docs.select(pack_input_row(), document_key()).join(
            disable_broadcast(removed_lines), "doc", "left"
        ),
        text=F.when(F.isnull("gone"), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        n_lines_removed=F.zeroifnull(F.array_size("gone")).cast("long"),
    )


def _line_position() -> Column:
    return F.struct("doc", "line_no").alias("place")


def _fingerprint_lines(texts: DataFrame, min_fuzzy_chars: int) -> DataFrame:
    """Return the position, 128-bit digest and half-line hashes of each line containing a word."""
    line, n_chars = F.col("line"), F.col("n_chars")

    def hash_halves(size: Column) -> Column:
        prefix = F.substring(line, 1, size)
        suffix = F.substring(line, n_chars - size + 1, size)
        return F.array(
            F.xxhash64(F.lit("first"), prefix), F.xxhash64(F.lit("last"), suffix)
        )

    # Half sizes depend on the variant length, which is either the line length or one less.
    half_sizes = [
        F.floor((n_chars - n_deleted) / (2 * HALF_STEP)) * HALF_STEP
        for n_deleted in (0, 1)
    ]
    half_hashes = F.flatten(
        F.transform(
            F.array_distinct(F.array(*half_sizes).cast("array<int>")), hash_halves
        )
    )
    return (
        texts.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(has_word(line))
        .withColumn("n_chars", F.length(line))
        .select(
            _line_position(),
            *(F.xxhash64(F.lit(name), line).alias(name) for name in _DIGEST),
            F.when(n_chars >= min_fuzzy_chars, half_hashes).alias("halves"),
        )
    )


def _find_duplicates_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return all but the first row for each key, with the key's `earliest` position."""
    aggregates = [F.min("place").alias("earliest"), F.count("*").alias("n")]
    grouped = with_group_aggregates(
        df, key_cols, "place", aggregates, having=F.col("n") > 1
    )
    return grouped.filter(F.col("place") > F.col("earliest"))


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    return _find_duplicates_by_key(lines, _DIGEST).select("place")


def _find_fuzzy_candidates(lines: DataFrame) -> DataFrame:
    """Return the first position of each line that shares a half with a different line."""
    halves = lines.select("place", *_DIGEST, F.explode("halves").alias("half"))
    has_distinct_lines = (F.min("digest") != F.max("digest")).alias("mixed")
    shared_halves = with_group_aggregates(
        halves, ["half"], "place", [has_distinct_lines], having=F.col("mixed")
    )
    return (
        shared_halves.groupBy(*_DIGEST)
        .agg(F.min("place").alias("place"))
        .select("place")
    )


def _with_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    line_nos_by_doc = positions.groupBy("place.doc").agg(
        F.collect_list("place.line_no").alias("line_nos")
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "line_nos", lambda n: F.struct(n.alias("line_no"), lines[n].alias("line"))
        )

    matched = texts.join(disable_broadcast(line_nos_by_doc), "doc")
    matched = matched.select("doc", F.inline(let(F.split("text", "\n"), select_lines)))
    return matched.distinct().select(_line_position(), "line").hint("rebalance")


def _find_shared_blocks(candidates: DataFrame) -> DataFrame:
    """Return the blocks whose surrounding prefix and suffix match those of another line.

    `head` and `tail` are the prefix and suffix lengths in characters.
    """
    line = F.col("line")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    n_chars = F.col("n_chars")
    variant_len = n_chars - F.col("deleted")
    # This width balances the cost of hashing a line for each block and a block for each variant.
    width = F.ceil(4 * F.sqrt(variant_len + 1)).cast("int")
    prefix_and_suffix = F.substring(line, 1, prefix_len), F.substring(
        line, n_chars - suffix_len + 1, suffix_len
    )
    blocks = stored(
        candidates.withColumn("n_chars", F.length(line))
        .withColumn("deleted", F.explode(F.lit([0, 1])))
        .withColumn("head", F.explode(F.sequence(F.lit(0), variant_len, width)))
        .withColumn("tail", F.greatest(variant_len - prefix_len - width, F.lit(0)))
        .select(
            "place",
            "deleted",
            prefix_len,
            suffix_len,
            F.xxhash64(variant_len, *prefix_and_suffix).alias("outside"),
            F.substring(line, prefix_len + 1, n_chars - prefix_len - suffix_len).alias(
                "block"
            ),
        )
    )
    is_shared = ((F.count("*") > 1) & (F.max("deleted") == 1)).alias("shared")
    return with_group_aggregates(
        blocks, ["outside"], "place", [is_shared], having=F.col("shared")
    )


def _build_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each line's position (`place`) with the `earliest` line sharing each of its variants."""
    block = F.col("block")
    edit_offset = F.col("cut")
    n_deleted = F.col("deleted")
    variant_hash = F.xxhash64(
        "outside",
        F.left(block, edit_offset),
        F.substr(block, edit_offset + n_deleted + 1),
    )
    variants = (
        stored(_find_shared_blocks(candidates))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(block) - n_deleted)))
        .select("place", "head", "tail", variant_hash.alias("variant"))
    )
    duplicates = _find_duplicates_by_key(variants, ["variant"])
    return stored(duplicates.select("place", "earliest", "head", "tail").distinct())


def _verify_candidate_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the positions of lines confirmed to be within one edit of the paired earlier line."""
    prefix_len = F.col("head")
    suffix_len = F.col("tail")

    def extract_block(line_col: str) -> Column:
        return F.substring(
            line_col, prefix_len + 1, F.length(line_col) - prefix_len - suffix_len
        )

    earlier_lines = candidates.toDF("earliest", "earlier_line")
    pairs = lookup_join(pairs, earlier_lines, ["earliest"], spread_by="place")
    pairs = pairs.join(disable_broadcast(candidates), "place")
    # Levenshtein takes quadratic time, so skip the common prefix and suffix, which add no distance.
    return pairs.filter(
        (F.left("line", prefix_len) == F.left("earlier_line", prefix_len))
        & (F.right("line", suffix_len) == F.right("earlier_line", suffix_len))
        & (F.levenshtein(extract_block("line"), extract_block("earlier_line"), 1) >= 0)
    ).select("place")
