"""Text quality counts and ratios, implemented as Spark expressions over the full text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.corpus import WORD_PATTERN, has_word, let

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_counts(text: Column) -> Column:
    """Return a struct of text counts, all 0 for empty text.

    `word_chars` counts code points in words. `n_dup_lines` counts lines that contain a word and
    duplicate an earlier line. `n_repeat_words` counts words covered by any repeated trigram.
    """

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars(r"\p{Nd}"),
            "n_punctuation": count_chars(r"\p{P}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), has_word)
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def text_features(counts: Column) -> dict[str, Column]:
    """Derive features for threshold rules from `text_counts`. Denominators are floored at 1."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"].cast("double"),
    }


def window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash per `width`-word n-gram. `words` must be cheap to evaluate (see `let`)."""
    last_words = F.slice(words, width, F.size(words))
    return F.transform(
        last_words,
        lambda last, start: F.xxhash64(
            *(words[start + i] for i in range(width - 1)), last
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, found by sorting hashes and comparing neighbours."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(ngrams, i - 1)
            next_ngram = F.get(ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    width = F.lit(REPEAT_WINDOW)
    ngrams = F.transform(
        window_hashes(words, REPEAT_WINDOW),
        lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
    )
    return let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
