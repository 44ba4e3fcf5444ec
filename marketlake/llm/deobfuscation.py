"""Restore obfuscated words, such as `1d10t`, `i d i o t` or `idiooot`, to their intended spelling.

Obfuscation is modeled as a noisy channel. Each ambiguous character expands to weighted candidate
replacements, and Viterbi decoding finds the most likely path through the resulting lattice, given
the channel costs and a `CharacterModel`. The search is exact: no state is ever pruned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.character_model import NGRAM_ORDER, WORD_START, CharacterModel
from marketlake.llm.ragged import flatten_binary_array

# Leetspeak substitutions: digits and symbols mapped to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATOR_CHARS = " .-_*"

# Channel costs, as negative log probabilities.
SYMBOL_COST = 2.0
LOOKALIKE_COST = 3.0
SEPARATOR_COST = 2.0
DOUBLING_COST = 6.0
ELONGATION_COST = 2.0

_SYMBOLS = re.escape("".join(LOOKALIKES))
_INNER_SEPARATOR_PATTERN = (
    rf"(?<=[\w{_SYMBOLS}])[{re.escape(SEPARATOR_CHARS)}](?=[\w{_SYMBOLS}])"
)
_AMBIGUOUS_PATTERN = re.compile(
    rf"([{_SYMBOLS}])(?:(?: \1){{2,}}|\1*)|([^\W\d_])\2+|{_INNER_SEPARATOR_PATTERN}"
)
_LETTER_PATTERN = re.compile(r"[^\W\d_]")

Candidates = list[tuple[str, float]]


def restore_tokens(tokens: Iterable[str], model: CharacterModel) -> list[str]:
    """Return the most likely intended spelling of each token from `split_tokens`."""
    parts = list(map(_split_ambiguous_span, tokens))
    decoded = {span: _decode(span, model) for span in {span for _, span, _ in parts}}
    return [prefix + decoded[span] + suffix for prefix, span, suffix in parts]


def get_scored_ngrams(tokens: Iterable[str]) -> set[str]:
    """Return every n-gram that `restore_tokens` will score with its model for these tokens."""
    ngrams = set()
    for span in {_split_ambiguous_span(token)[1] for token in tokens}:
        contexts = {WORD_START}
        for candidates in _build_lattice(span):
            transitions = [
                _advance_context(context, candidate)
                for context in contexts
                for candidate, _ in candidates
            ]
            contexts = {next_context for _, next_context in transitions}
            if len(transitions) > 1:
                ngrams.update(
                    *(transition_ngrams for transition_ngrams, _ in transitions)
                )
    return ngrams


def may_be_obfuscated(tokens: pa.Array) -> pa.BooleanArray:
    """Return a cheap prefilter mask that includes every token `restore_tokens` could change."""
    code_points = np.frombuffer(
        flatten_binary_array(tokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    token_indices = np.repeat(np.arange(len(tokens)), pc.utf8_length(tokens))
    has_repeated_char = np.zeros(len(tokens), bool)
    has_repeated_char[
        token_indices[1:][(np.diff(code_points) == 0) & (np.diff(token_indices) == 0)]
    ] = True
    has_symbol = pc.match_substring_regex(
        tokens, f"[{_SYMBOLS}]|.[{re.escape(SEPARATOR_CHARS)}]."
    )
    return pc.or_(has_symbol, pa.array(has_repeated_char))


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split texts on whitespace, keeping runs of three or more single characters as one token.

    Tokens are lowercased and dictionary-encoded, with one dictionary shared by all texts.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(lowercased))
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    is_single_char = pc.utf8_length(words).to_numpy() == 1
    can_end_run = is_single_char | (
        pc.utf8_length(pc.ascii_rtrim(words, ".,!?")).to_numpy() == 1
    )

    continues_run = np.zeros(len(words) + 1, bool)
    continues_run[1:-1] = is_single_char[:-1] & can_end_run[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    )
    tokens = pc.binary_join(pa.ListArray.from_arrays(starts, words), " ")
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), tokens.dictionary_encode()
    )


def _split_ambiguous_span(token: str) -> tuple[str, str, str]:
    """Split a token into a prefix, the ambiguous span with its n-gram context, and a suffix.

    The same span often recurs across tokens, so its decoding can be reused.
    """
    matches = list(_AMBIGUOUS_PATTERN.finditer(token))
    if not (matches and _LETTER_PATTERN.search(token)):
        return token, "", ""
    start = max(matches[0].start() - NGRAM_ORDER + 1, 0)
    end = matches[-1].end() + NGRAM_ORDER - 1
    return token[:start], token[start:end], token[end:]


def _decode(token: str, model: CharacterModel) -> str:
    """Viterbi-decode a token. Each state maps a model context to the best path ending in it."""
    states = {WORD_START: (0.0, None)}
    for candidates in _build_lattice(token):
        next_states = {}
        has_alternatives = len(states) * len(candidates) > 1
        for context, (cost, path) in states.items():
            for candidate, channel_cost in candidates:
                ngrams, next_context = _advance_context(context, candidate)
                total_cost = (
                    cost + channel_cost + sum(map(model.cost, ngrams))
                    if has_alternatives
                    else 0.0
                )
                if (
                    next_context not in next_states
                    or total_cost < next_states[next_context][0]
                ):
                    next_states[next_context] = total_cost, (path, candidate)
        states = next_states

    segments, (_, path) = [], min(states.values(), key=lambda state: state[0])
    while path:
        path, candidate = path
        segments.append(candidate)
    return "".join(reversed(segments))[:-1]


def _build_lattice(token: str) -> Iterator[Candidates]:
    """Yield the candidates for each segment of the token, including a terminating space."""
    offset = 0
    for match in _AMBIGUOUS_PATTERN.finditer(token):
        if match.start() > offset:
            yield [(token[offset : match.start()], 0.0)]
        yield _generate_candidates(match[0])
        offset = match.end()
    yield [(f"{token[offset:]} ", 0.0)]


def _advance_context(context: str, candidate: str) -> tuple[list[str], str]:
    """Return the n-grams to score for `candidate` and the resulting context.

    Only the first few characters are scored, since the rest do not depend on the preceding path.
    """
    ngrams = []
    for character in candidate[: NGRAM_ORDER - 1]:
        if character.isalpha():
            ngrams.append(context + character)
            context = ngrams[-1][1:]
        elif context != WORD_START:
            ngrams.append(f"{context} ")
            context = WORD_START
    return ngrams, (
        context
        if len(candidate) < NGRAM_ORDER
        else _advance_context(WORD_START, candidate[1 - NGRAM_ORDER :])[1]
    )


def _generate_candidates(run: str) -> Candidates:
    """Return (candidate, cost) pairs for a run of one character, with the unchanged run first."""
    character = run[0]
    shortening_cost = DOUBLING_COST if len(run) == 2 else ELONGATION_COST
    length_costs = [
        (n, shortening_cost if n < len(run) else 0.0) for n in (1, 2) if n <= len(run)
    ]
    if character.isalpha():
        return [
            (run, 0.0),
            *((character * n, cost) for n, cost in length_costs if n < len(run)),
        ]

    candidates = [(run, SYMBOL_COST if character in LOOKALIKES else 0.0)]
    # Three or more of the same symbol, spaced or not, are decoration or emphasis, not a letter.
    if len(run) <= 2 or character.isdigit():
        letters = LOOKALIKES.get(character, "")
        candidates += [
            (c * n, LOOKALIKE_COST + cost) for c in letters for n, cost in length_costs
        ]
    if len(run) == 1 and character in SEPARATOR_CHARS:
        candidates.append(("", SEPARATOR_COST))
    return candidates
