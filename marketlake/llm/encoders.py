"""Wrappers for running public tokenizers efficiently over a corpus."""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import struct
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa

from marketlake.llm.ragged import build_binary_array, flatten_binary_array

ID_BYTES = 4

# Per-worker chunk size and word cache limits, which together use about 160 MB of memory.
CHUNK_BYTES = 2 << 20
MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 64

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Latin, Greek and Cyrillic letters.
_LETTERS = [
    c for c in map(chr, range(0x500)) if unicodedata.category(c) in ("Ll", "Lu")
]
# UTF-8 lead bytes of all whitespace and control characters.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}

Encode = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer: a `.json` file for tokenizers or a `.model` file for sentencepiece.

    When shared through `WorkerCachedBroadcast`, it is loaded once per worker, and workers do not
    need access to the file.
    """

    library: str
    content: bytes

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Encoder:
        """Read `name` from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / name
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of the tokenizer file and library version, since either can change token ids."""
        library = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library + self.content).hexdigest()

    @cached_property
    def encode(self) -> Encode:
        """A function that encodes each text to token ids, packed by `pack_ids`.

        It adds no special tokens and applies no truncation or padding.
        """
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return _make_batch_encoder(lambda text: pack_ids(processor.encode(text)))

        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _supports_per_word_encoding(json.loads(self.content)):
            return _CachedWordEncoder(tokenizer).encode
        return _make_batch_encoder(partial(_encode_full_text, tokenizer))

    def __getstate__(self) -> dict:
        return {"library": self.library, "content": self.content}


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _make_batch_encoder(encode: Callable[[str], bytes]) -> Encode:
    return lambda texts: pa.array(map(encode, texts.to_pylist()), pa.large_binary())


def _encode_full_text(tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _supports_per_word_encoding(config: dict) -> bool:
    """Return True if no step of the tokenizer pipeline can cross a word boundary."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            keeps_matches = step["behavior"] == "Removed" and step["invert"]
            return keeps_matches and step["pattern"] == {"Regex": _WORD_PATTERN}
        return is_unprefixed_byte_level(step) and step.get("use_regex", True)

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_context_independent(token: dict) -> bool:
        flags = ["lstrip", "rstrip", "single_word", "normalized"]
        return not any(map(token.get, flags)) and not re.search(r"\s", token["content"])

    pre_tokenizers = get_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config.get("normalizer"), "normalizers")
        )
        and any(map(splits_words, pre_tokenizers[:1]))
        and all(
            is_unprefixed_byte_level(step) and not splits_words(step)
            for step in pre_tokenizers[1:]
        )
        and all(map(is_context_independent, config.get("added_tokens", [])))
        and not config["model"].get("dropout")
    )


class _CachedWordEncoder:
    """Encode texts by concatenating cached per-word token ids, since most words repeat.

    Texts are split only where the tokenizer is guaranteed to split them. On a cache miss, a plain
    alphabetic word goes directly to the tokenizer's model, using a translation table that
    reproduces normalization and pre-tokenization. Anything else runs through the full pipeline.
    """

    def __init__(self, tokenizer):
        self._whole = partial(_encode_full_text, tokenizer)
        self._tokenize = tokenizer.model.tokenize
        self._remembered = lru_cache(MAX_CACHED_WORDS)(self._encode_word)

        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_first_chars = {token[0] for token in added_tokens}

        def preprocess(text: str) -> str:
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
            return "".join(pre_token for pre_token, _ in pre_tokens)

        def build_byte_mask(byte_values) -> np.ndarray:
            return np.isin(np.arange(256), list(byte_values))

        letters = "".join(
            c for c in _LETTERS if normalize(c).isalpha() and c not in added_first_chars
        )
        self._is_plain = re.compile(f" ?[{letters}]+").fullmatch
        self._spelling = {ord(c): preprocess(c) for c in f" {letters}"}
        self._opens_word = ~build_byte_mask(
            _WHITESPACE_LEAD_BYTES | {c.encode()[0] for c in added_first_chars}
        )
        self._is_letter = build_byte_mask(string.ascii_letters.encode())
        self._is_mark = build_byte_mask(
            set(string.punctuation.encode()) - set("".join(added_tokens).encode())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        boundaries = self._cuts(data, offsets)
        words = build_binary_array(data, boundaries).dictionary_encode()
        encoded_words = [
            (
                self._remembered(word)
                if len(word) <= MAX_CACHED_WORD_BYTES
                else self._encode_word(word)
            )
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, word_offsets = flatten_binary_array(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return build_binary_array(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Boundaries fall between texts, before a word's leading space, on both sides of its leading
        newline, and before its trailing punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        current_bytes, next_bytes = data[:-1], data[1:]
        precedes_word = self._opens_word.take(next_bytes) & ~is_boundary[1:-1]
        is_leading_newline = (current_bytes == ord("\n")) & precedes_word
        is_boundary[:-2] |= is_leading_newline | (
            (current_bytes == ord(" ")) & precedes_word
        )
        is_boundary[1:-1] |= is_leading_newline | (
            self._is_letter.take(current_bytes) & self._is_mark.take(next_bytes)
        )
        return np.flatnonzero(is_boundary)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if not self._is_plain(text):
            return self._whole(text)
        return pack_ids(
            [token.id for token in self._tokenize(text.translate(self._spelling))]
        )
