"""Provider file formats and the parsers that convert them to typed records.

A *parsed* DataFrame has one row per record, plus one row with a null `item_no` for each file
without records, so a single pass yields both the records and the status of every file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketlake.functions.json_values import (
    BOOLEAN,
    NUMBER,
    TEXT,
    INTEGER,
    JsonType,
    list_of,
    object_of,
)
from marketlake.functions.text import blank_to_null
from marketlake.schemas import LANDED_FILES, Field, TableSpec
from marketlake.sources.records import ParsedContent, RecordReader

FILE_COLUMNS = (
    "file_id",
    "feed",
    "folder",
    "file_name",
    "batch_date",
    "page_no",
    "modified_at",
)


@dataclass(frozen=True)
class Payload:
    """A feed's file format.

    `fields` maps each column to its JSON key and type. Records are in a top-level array or nested
    under the `envelope` key. If `omits_empty`, the provider omits that key on days without records.
    """

    feed: str
    fields: Mapping[str, tuple[str, JsonType]]
    envelope: str | None = None
    omits_empty: bool = False
    position: str = "item_no"

    @property
    def spec(self) -> TableSpec:
        """The table spec for this feed's records in the lake."""
        return TableSpec(
            self.feed,
            (
                *(field for field in LANDED_FILES.fields if field.name in FILE_COLUMNS),
                Field(self.position, "int", required=True),
                *(
                    Field(column, dtype.sql)
                    for column, (_, dtype) in self.fields.items()
                ),
            ),
            key=("file_id", self.position),
        )

    @property
    def reader(self) -> RecordReader:
        json_keys = [key for key, _ in self.fields.values()]
        record_type = pa.struct(
            [(column, dtype.raw) for column, (_, dtype) in self.fields.items()]
        )
        return RecordReader(json_keys, record_type, self.envelope, self.omits_empty)

    def columns(self, record: Column) -> list[Column]:
        """Convert a raw record struct from `reader` to typed columns."""
        return [
            dtype.convert(record[name]).alias(name)
            for name, (_, dtype) in self.fields.items()
        ]

    def fingerprint(self) -> Column:
        """Hash a typed record's content, serialized as JSON so null positions affect the hash."""
        return F.xxhash64(F.to_json(F.struct(*self.fields)))


MARKETS = Payload(
    "markets",
    {
        "market_type": ("market_type", TEXT),
        "region_name": ("region", TEXT),
        "primary_exchanges": ("primary_exchanges", TEXT),
        "local_open": ("local_open", TEXT),
        "local_close": ("local_close", TEXT),
        "current_status": ("current_status", TEXT),
        "notes": ("notes", TEXT),
    },
    envelope="markets",
    omits_empty=True,
)

COMPANIES = Payload(
    "companies",
    {
        "company_name": ("name", TEXT),
        "ticker": ("ticker", TEXT),
        "exchange_name": ("exchange", TEXT),
        "is_delisted": ("isDelisted", BOOLEAN),
        "category": ("category", TEXT),
        "industry_sector": ("sector", TEXT),
        "industry_name": ("industry", TEXT),
        "sic": ("sic", TEXT),
        "sic_sector": ("sicSector", TEXT),
        "sic_industry": ("sicIndustry", TEXT),
        "currency": ("currency", TEXT),
        "company_location": ("location", TEXT),
    },
)

BARS = Payload(
    "bars",
    {
        "ticker": ("T", TEXT),
        "volume": ("v", NUMBER),
        "vwap": ("vw", NUMBER),
        "open_price": ("o", NUMBER),
        "close_price": ("c", NUMBER),
        "high_price": ("h", NUMBER),
        "low_price": ("l", NUMBER),
        "epoch_ms": ("t", INTEGER),
        "n_trades": ("n", INTEGER),
        "is_otc": ("otc", BOOLEAN),
    },
    envelope="results",
    omits_empty=True,
)

_TOPIC_ENTRY = object_of(topic=TEXT, relevance_score=NUMBER)
_TICKER_ENTRY = object_of(
    ticker=TEXT,
    relevance_score=NUMBER,
    ticker_sentiment_score=NUMBER,
    ticker_sentiment_label=TEXT,
)

NEWS = Payload(
    "news",
    {
        "title": ("title", TEXT),
        "url": ("url", TEXT),
        "time_published": ("time_published", TEXT),
        "authors": ("authors", list_of(TEXT)),
        "summary": ("summary", TEXT),
        "source_name": ("source", TEXT),
        "overall_sentiment_score": ("overall_sentiment_score", NUMBER),
        "overall_sentiment_label": ("overall_sentiment_label", TEXT),
        "topics": ("topics", list_of(_TOPIC_ENTRY)),
        "ticker_sentiment": ("ticker_sentiment", list_of(_TICKER_ENTRY)),
    },
    envelope="feed",
)

STAGED_COMPANIES = Payload(
    "staged_companies",
    {
        "exchange_id": ("exchange_id", INTEGER),
        "industry_id": ("industry_id", INTEGER),
        "sic_id": ("sic_id", INTEGER),
        "company_name": ("company_name", TEXT),
        "ticker": ("ticker", TEXT),
        "is_delisted": ("is_delisted", BOOLEAN),
        "category": ("category", TEXT),
        "currency": ("currency", TEXT),
        "company_location": ("company_location", TEXT),
    },
    position="line_no",
)

ARRAY_PAYLOADS = {payload.feed: payload for payload in (MARKETS, COMPANIES, BARS, NEWS)}


def parse_files(files: DataFrame, payload: Payload) -> DataFrame:
    """Parse files whose `body` holds a JSON array of any size. Requires no session configuration.

    `status` is `corrupt`, `no_array`, `empty` or `ok`. `n_records` is null for an unreadable file.
    """
    return _parse(files, payload, payload.reader.json_array)


def json_array_status(feed: Column, body: Column) -> Column:
    """Return a struct of a JSON file's parse `status` and array `length` (null if no array)."""
    readers = {name: payload.reader for name, payload in ARRAY_PAYLOADS.items()}
    return_type = pa.struct([("status", pa.string()), ("length", pa.int64())])

    def get_status(feed: pa.Scalar, body: pa.Scalar) -> tuple:
        status, chunks = readers[feed.as_py()].json_array(body.as_py() or b"")
        return status, sum(map(len, chunks)) if status in ("empty", "ok") else None

    @F.arrow_udf(from_arrow_type(return_type))
    def get_statuses(feeds: pa.Array, bodies: pa.Array) -> pa.Array:
        return pa.array(list(map(get_status, feeds, bodies)), return_type)

    return get_statuses(feed, body.cast("binary"))


def _parse(
    files: DataFrame, payload: Payload, parser: Callable[[bytes], ParsedContent]
) -> DataFrame:
    """Split each file into records in a single task, then rebalance them for type conversion."""
    record_type = payload.reader.shape

    def parse_file(file: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        status, chunks = parser(file["body"][0].as_py() or b"")
        n_records = None if chunks is None else sum(map(len, chunks))
        offset = 0
        for chunk in chunks or [pa.nulls(1, record_type)]:
            positions = np.arange(offset, offset + len(chunk), dtype=np.int32)
            offset += len(chunk)
            yield pa.record_batch(
                {
                    "file": pa.repeat(file["file"][0], len(chunk)),
                    "status": pa.repeat(status, len(chunk)),
                    "n_records": pa.repeat(
                        pa.scalar(n_records, pa.int64()), len(chunk)
                    ),
                    "item_no": positions if chunks else pa.nulls(1, pa.int32()),
                    "record": chunk,
                }
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from parse_file(batch.slice(row_index, 1))

    bodies = files.select(
        F.struct(*FILE_COLUMNS).alias("file"), F.col("body").cast("binary")
    )
    schema = (
        bodies.select("file").schema.add("status", "string").add("n_records", "long")
    )
    schema = schema.add("item_no", "integer").add(
        "record", from_arrow_type(record_type)
    )
    return (
        bodies.mapInArrow(parse_batches, schema)
        .hint("rebalance")
        .select(
            "file.*",
            "status",
            "n_records",
            "item_no",
            *payload.columns(F.col("record")),
        )
    )


def select_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("item_no").isNotNull()).drop("status", "n_records")


def select_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.zeroifnull("item_no") == 0).select(
        *FILE_COLUMNS, "status", "n_records"
    )


def parse_lines(lines: DataFrame, payload: Payload) -> DataFrame:
    """Parse JSON Lines from rows of file metadata, `line_no` and `line`, skipping blank lines.

    Lines that are not JSON objects keep their raw text in `unreadable_line`.
    """
    reader = payload.reader

    @F.arrow_udf(from_arrow_type(reader.shape))
    def parse(raw_lines: pa.Array) -> pa.Array:
        return reader.json_lines(raw_lines.to_pylist())

    return (
        lines.where(blank_to_null(F.col("line")).isNotNull())
        .hint("rebalance")
        .withColumn("record", parse(F.col("line").cast("binary")))
        .select(
            *FILE_COLUMNS,
            "line_no",
            F.when(F.isnull("record"), F.col("line")).alias("unreadable_line"),
            *payload.columns(F.col("record")),
        )
    )
