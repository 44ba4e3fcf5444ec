"""Test data builders. All companies, headlines and addresses are fictional."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.schemas import TableSpec
from marketlake.sources.dataset import Dataset

MONDAY = date(2025, 3, 3)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def at(day_offset: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime.combine(day(day_offset), datetime.min.time()) + timedelta(
        hours=hour, minutes=minute, seconds=second
    )


def to_epoch_ms(timestamp: datetime) -> int:
    return round(timestamp.replace(tzinfo=timezone.utc).timestamp() * 1000)


def compact(timestamp: datetime) -> str:
    return timestamp.strftime("%Y%m%dT%H%M%S")


def arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(spec.ddl))
    )


def frame(spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(spec, rows), spec.ddl)


def make_df(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return SparkSession.active().createDataFrame(table, schema_ddl)


def write_dataset(data_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    dataset = Dataset(SparkSession.active(), str(data_dir))
    for spec, rows in tables.items():
        pq.write_table(arrow_table(spec, rows), dataset.path(spec))
    return str(data_dir)


def market(seq: int, region: str | None, exchanges: str | None, **overrides) -> dict:
    return {
        "seq": seq,
        "batch_date": MONDAY,
        "region_name": region,
        "primary_exchanges": exchanges,
        "local_open": "09:30",
        "local_close": "16:00",
        **overrides,
    }


_COMPANY_DEFAULTS = {
    "is_delisted": False,
    "exchange_name": "NYSE",
    "category": "Common",
    "industry_sector": "Tech",
    "industry_name": "Software",
    "sic_sector": "Services",
    "sic_industry": "Programs",
    "currency": "USD",
    "company_location": "Lakeside; Northland",
}


def company(seq: int, ticker: str | None, **overrides) -> dict:
    """Build a company feed row."""
    fields = {
        "seq": seq,
        "batch_date": MONDAY,
        "ticker": ticker,
        "company_name": f"{ticker} Inc",
    }
    return {**_COMPANY_DEFAULTS, **fields, "sic": "1000", **overrides}


def listing(listing_id: int, ticker: str, **overrides) -> dict:
    """Build a row for the master companies table."""
    ids = {"listing_id": listing_id, "exchange_id": 1, "industry_id": 1, "sic_id": 1000}
    fields = {"ticker": ticker, "company_name": f"{ticker} Inc", "loaded_at": at(-30)}
    return {**_COMPANY_DEFAULTS, **ids, **fields, **overrides}


def company_version(company_id: int, ticker: str, **overrides) -> dict:
    """Build a company dimension row."""
    fields = {
        "company_id": company_id,
        "ticker": ticker,
        "company_name": f"{ticker} Inc",
    }
    return {
        **_COMPANY_DEFAULTS,
        **fields,
        "region_name": "Northland",
        "loaded_at": at(-30),
        **overrides,
    }


def _default_bar_values(on: int) -> dict:
    prices = {"vwap": 10.0, "open_price": 9.0, "close_price": 11.0}
    trading_session = {
        "batch_date": day(on),
        "epoch_ms": to_epoch_ms(at(on, 21)),
        "n_trades": 10,
    }
    return {**prices, **trading_session, "high_price": 12.0, "low_price": 8.0}


def bar(seq: int, ticker: str | None, on: int = 0, **overrides) -> dict:
    return {
        "seq": seq,
        "ticker": ticker,
        "volume": 100.0,
        **_default_bar_values(on),
        **overrides,
    }


def candle(candle_id: int, company_id: int, on: int = 0, **overrides) -> dict:
    ids = {"candle_id": candle_id, "company_id": company_id}
    return {**ids, "volume": 100, **_default_bar_values(on), **overrides}


def tag(topic: str | None, relevance: str | None = "0.5") -> dict:
    return {"topic": topic, "relevance_score": relevance}


def mention(ticker: str | None, score="0.25", relevance="0.5", label="Bullish") -> dict:
    return {
        "ticker": ticker,
        "relevance_score": relevance,
        "ticker_sentiment_score": score,
        "ticker_sentiment_label": label,
    }


def news_item(seq: int, on: int = 0, **overrides) -> dict:
    """Build a news feed row."""
    return {
        "seq": seq,
        "batch_date": day(on),
        "title": f"Story {seq}",
        "url": f"https://news.example/{seq}",
        "time_published": compact(at(on, 9, 15)),
        "authors": ["Desk"],
        "summary": "Text",
        "source_name": "Wire",
        "overall_sentiment_score": 0.125,
        "overall_sentiment_label": "Neutral",
        "topics": [],
        "ticker_sentiment": [],
        **overrides,
    }


def json_bar(ticker: str, on: int = 0, **overrides) -> dict:
    """Build a bar in the provider's raw JSON format."""
    prices = {"vw": 10.0, "o": 9.0, "c": 11.0, "h": 12.0, "l": 8.0}
    return {
        "T": ticker,
        "v": 100,
        **prices,
        "t": to_epoch_ms(at(on, 21)),
        "n": 10,
        **overrides,
    }


def json_item(seq: int, on: int = 0, **overrides) -> dict:
    """Build a news item in the provider's raw JSON format."""
    fields = news_item(seq, on, **overrides)
    del fields["seq"], fields["batch_date"]
    return {"source": fields.pop("source_name"), **fields}


def write_landing_file(
    root: Path, relative_path: str, body, modified_at: datetime = at(1)
) -> str:
    """Write a file under the landing zone `root`, serializing a non-string body as JSON."""
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((body if isinstance(body, str) else json.dumps(body)).encode())
    os.utime(path, (to_epoch_ms(modified_at) / 1000,) * 2)
    return str(root)


def landed_file(file_id: int, feed: str, body, on: int = 0, **overrides) -> dict:
    """Build a landed file row, serializing a non-string body as JSON."""
    return {
        "file_id": file_id,
        "folder": f"{feed}/desk",
        "file_name": f"{feed}_{file_id}.json",
        "feed": feed,
        "batch_date": day(on),
        "page_no": 1 if feed == "news" else None,
        "modified_at": at(on + 1, 1),
        "body": body if isinstance(body, str) else json.dumps(body),
        **overrides,
    }
