"""Parse a single JSON file into records within a Spark task.

Spark's JSON reader treats `T` and `t` as the same field, and its variant parser rejects an entire
document if it is too large or contains a duplicate key or a long number. Records are therefore
parsed here one at a time, with all scalars as strings, and Spark then casts each field separately.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_RECORDS = 5_000

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}]')
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_MAX_NESTING_DEPTH = 20

# A file's parse status and its record chunks (None if the file is unreadable).
ParsedContent = tuple[str, list[pa.Array] | None]


@dataclass(frozen=True)
class RecordReader:
    """Parses records into structs of type `shape`, populated from the source fields in `names`.

    The JSON array is either top-level or nested under the `envelope` key. If `omits_empty` is set,
    that key may be missing.
    """

    names: Sequence[str]
    shape: pa.StructType
    envelope: str | None = None
    omits_empty: bool = False

    def json_array(self, content: bytes) -> ParsedContent:
        """Parse an array. The status is `corrupt` (invalid JSON), `no_array`, `empty` or `ok`."""
        cursor = _JsonCursor(content)
        chunks, is_omitted = None, False
        try:
            if cursor.take("{"):
                is_omitted = True
                for key in cursor.keys():
                    if key == self.envelope:
                        is_omitted = cursor.take("null")
                        chunks = None if is_omitted else self._array(cursor)
                    else:
                        cursor.value()
            else:
                chunks = self._array(cursor)
            cursor.end()
        except ValueError:
            return "corrupt", None
        if chunks is None:
            return "no_array", [] if is_omitted and self.omits_empty else None
        return "ok" if chunks else "empty", chunks

    def json_lines(self, lines: Iterable[bytes]) -> pa.Array:
        """Parse one record per line, with null for any line that is not a JSON object."""

        def parse_line(line: bytes) -> tuple | None:
            cursor = _JsonCursor(line)
            with suppress(ValueError):
                value = cursor.value()
                cursor.end()
                return self._record(value)

        return pa.array([parse_line(line) for line in lines], self.shape)

    def _array(self, cursor: _JsonCursor) -> list[pa.Array] | None:
        if cursor.take("["):
            return self._chunks(cursor.value() for _ in cursor.members("]"))
        cursor.value()
        return None

    def _chunks(self, values: Iterator) -> list[pa.Array]:
        chunks = iter(
            lambda: list(map(self._record, islice(values, CHUNK_RECORDS))), []
        )
        return [pa.array(chunk, self.shape) for chunk in chunks]

    @cached_property
    def _record(self) -> Callable:
        return _make_converter(self.shape, self.names)


def _make_converter(dtype: pa.DataType, names: Sequence[str] | None = None) -> Callable:
    """Build a function that coerces a value to `dtype`, with incompatible values as null."""
    if pa.types.is_list(dtype):
        convert_item = _make_converter(dtype.value_type)
        return lambda value: (
            list(map(convert_item, value)) if isinstance(value, list) else None
        )
    if pa.types.is_struct(dtype):
        converters = [
            (name, _make_converter(field.type))
            for name, field in zip(names or dtype.names, dtype)
        ]

        def convert_record(value) -> tuple | None:
            if isinstance(value, dict):
                return tuple([convert(value.get(name)) for name, convert in converters])

        return convert_record
    return _text


def _text(value) -> str | None:
    if isinstance(value, str):
        return (
            value
            if value.isascii()
            else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
        )
    if isinstance(value, bool):
        return "true" if value else "false"
    return (
        None if value is None or isinstance(value, (list, dict, bytes)) else str(value)
    )


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class _JsonCursor:
    """A cursor over JSON text. Invalid JSON raises ValueError; the last duplicate key wins."""

    def __init__(self, content: bytes):
        self._text = content.decode(errors="replace")
        self._at = 0
        decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
        self._decode = decoder.raw_decode

    def take(self, token: str) -> bool:
        self._skip_blanks()
        matched = self._text.startswith(token, self._at)
        self._at += len(token) * matched
        return matched

    def value(self):
        self._skip_blanks()
        try:
            value, self._at = self._decode(self._text, self._at)
        except RecursionError:
            value, _ = self._decode("".join(self._without_depths()))
        return value

    def members(self, closing_bracket: str) -> Iterator[None]:
        """Yield before each member of the current array or object so the caller can consume it."""
        if self.take(closing_bracket):
            return
        yield
        while self.take(","):
            yield
        self._expect(self.take(closing_bracket))

    def keys(self) -> Iterator[str]:
        for _ in self.members("}"):
            self._expect(self.take('"'))
            key, self._at = json.decoder.scanstring(self._text, self._at)
            self._expect(self.take(":"))
            yield key

    def end(self) -> None:
        self._skip_blanks()
        self._expect(self._at == len(self._text))

    def _skip_blanks(self) -> None:
        self._at = _WHITESPACE.match(self._text, self._at).end()

    def _expect(self, condition: bool) -> None:
        if not condition:
            raise ValueError(f"Not JSON at character {self._at}")

    def _without_depths(self) -> Iterator[str]:
        """Yield text fragments of a value that is nested too deeply for the decoder.

        Content beyond `_MAX_NESTING_DEPTH`, which no field reads, is replaced with null.
        """
        depth = 0
        for token in _STRING_OR_BRACKET.finditer(self._text, self._at):
            prev_depth = depth
            depth = depth + (token[0] in "[{") - (token[0] in "]}")
            if prev_depth == _MAX_NESTING_DEPTH < depth:
                yield f"{self._text[self._at : token.start()]}null"
            elif depth == _MAX_NESTING_DEPTH < prev_depth:
                self._at = token.end()
            elif depth == 0:
                yield self._text[self._at : token.end()]
                self._at = token.end()
                return
