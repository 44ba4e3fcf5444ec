"""Schemas, keys and constraints for every feed and table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` declares a foreign key to that table's same-named column."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema and keys of a feed or table.

    `key` holds the columns that loads match rows on, `id` is the surrogate key assigned to new
    rows, and `dated_by` is the date column that determines the file layout.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    id: str | None = None
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.id,) if self.id else self.key

    def field(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    def length_limits(self, *columns: str) -> dict[str, int]:
        """Return the maximum character lengths defined for `columns` (default: all columns)."""
        fields = map(self.field, columns) if columns else self.fields
        return {field.name: field.max_length for field in fields if field.max_length}

    def extended(self, *fields: Field, **overrides) -> TableSpec:
        """Return a copy of this spec with `fields` appended and any `overrides` applied."""
        return replace(self, fields=(*self.fields, *fields), **overrides)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this schema, filling missing optional columns with null."""
        input_columns = set(df.columns)
        require_columns(df, [field.name for field in self.fields if field.required])
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.type})"
                f" AS {field.name}"
                for field in self.fields
            )
        )


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Raise a `ValueError` listing any columns in `names` that are missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


PRICE_COLUMNS = ("vwap", "open_price", "close_price", "high_price", "low_price")
CANDLE_VALUE_COLUMNS = ("volume", *PRICE_COLUMNS, "epoch_ms", "n_trades", "is_otc")
LISTING_KEY = ("ticker", "is_delisted")
MAX_TEXT_LENGTH = 255

# Record lineage: the landed file and the record's position in it. Records from a feed table have
# no file and use the feed's own `seq` as their position. Imported history has neither.
SOURCE_RECORD_KEY = ("file_id", "seq")
LOAD_ORDER = ("batch_date", *SOURCE_RECORD_KEY)

_ARRIVAL_FIELDS = (
    Field("seq", "bigint", required=True),
    Field("batch_date", "date", required=True),
)
_FILE_ID = Field("file_id", "bigint")
# Content hash of a landed record, used to detect changes when its file is rewritten.
_FINGERPRINT = Field("fingerprint", "bigint")
_LOADED_AT = Field("loaded_at", "timestamp_ntz")
_REJECT_REASON = Field("reject_reason", required=True)


# Feeds

MARKET_FEED = TableSpec(
    "market_feed",
    (
        *_ARRIVAL_FIELDS,
        Field("market_type"),
        Field("region_name"),
        Field("primary_exchanges"),
        Field("local_open"),
        Field("local_close"),
        Field("current_status"),
        Field("notes"),
    ),
    key=("seq",),
)

COMPANY_FEED = TableSpec(
    "company_feed",
    (
        *_ARRIVAL_FIELDS,
        Field("company_name"),
        Field("ticker"),
        Field("exchange_name"),
        Field("is_delisted", "boolean"),
        Field("category"),
        Field("industry_sector"),
        Field("industry_name"),
        Field("sic"),
        Field("sic_sector"),
        Field("sic_industry"),
        Field("currency"),
        Field("company_location"),
    ),
    key=("seq",),
)

BAR_FEED = TableSpec(
    "bar_feed",
    (
        *_ARRIVAL_FIELDS,
        Field("ticker"),
        Field("volume", "double"),
        *(Field(price, "double") for price in PRICE_COLUMNS),
        Field("epoch_ms", "bigint"),
        Field("n_trades", "bigint"),
        Field("is_otc", "boolean"),
    ),
    key=("seq",),
)

NEWS_FEED = TableSpec(
    "news_feed",
    (
        *_ARRIVAL_FIELDS,
        Field("title"),
        Field("url"),
        Field("time_published"),
        Field("authors", "array<string>"),
        Field("summary"),
        Field("source_name"),
        Field("overall_sentiment_score", "double"),
        Field("overall_sentiment_label"),
        Field("topics", "array<struct<topic:string,relevance_score:string>>"),
        Field(
            "ticker_sentiment",
            "array<struct<ticker:string,relevance_score:string,"
            "ticker_sentiment_score:string,ticker_sentiment_label:string>>",
        ),
    ),
    key=("seq",),
)

MASTER_FEEDS = (MARKET_FEED, COMPANY_FEED)
DAILY_FEEDS = (BAR_FEED, NEWS_FEED)

LANDED_FILES = TableSpec(
    "landed_files",
    (
        Field("file_id", "bigint", required=True),
        Field("folder", required=True),
        Field("file_name", required=True),
        Field("feed", required=True),
        Field("batch_date", "date", required=True),
        Field("page_no", "int"),
        Field("modified_at", "timestamp_ntz", required=True),
        Field("body", required=True),
    ),
    key=("file_id",),
)


# Master tables

REGIONS = TableSpec(
    "regions",
    (
        Field("region_id", "bigint", required=True),
        Field("region_name", required=True, max_length=50),
        Field("local_open", required=True),
        Field("local_close", required=True),
        _LOADED_AT,
    ),
    key=("region_name",),
    id="region_id",
)

EXCHANGES = TableSpec(
    "exchanges",
    (
        Field("exchange_id", "bigint", required=True),
        Field("region_id", "bigint", required=True, parent="regions"),
        Field("exchange_name", required=True, max_length=100),
        _LOADED_AT,
    ),
    key=("exchange_name",),
    id="exchange_id",
)

INDUSTRIES = TableSpec(
    "industries",
    (
        Field("industry_id", "bigint", required=True),
        Field("industry_name", required=True, max_length=MAX_TEXT_LENGTH),
        Field("industry_sector", required=True, max_length=MAX_TEXT_LENGTH),
        _LOADED_AT,
    ),
    key=("industry_name", "industry_sector"),
    id="industry_id",
)

SIC_INDUSTRIES = TableSpec(
    "sicindustries",
    (
        Field("sic_id", "bigint", required=True),
        Field("sic_industry", required=True, max_length=MAX_TEXT_LENGTH),
        Field("sic_sector", required=True, max_length=MAX_TEXT_LENGTH),
        _LOADED_AT,
    ),
    key=("sic_industry", "sic_sector"),
    id="sic_id",
)

COMPANIES = TableSpec(
    "companies",
    (
        Field("listing_id", "bigint", required=True),
        Field("exchange_id", "bigint", required=True, parent="exchanges"),
        Field("industry_id", "bigint", parent="industries"),
        Field("sic_id", "bigint", parent="sicindustries"),
        _LOADED_AT,
        Field("company_name", required=True, max_length=MAX_TEXT_LENGTH),
        Field("ticker", required=True, max_length=10),
        Field("is_delisted", "boolean", required=True),
        Field("category", max_length=MAX_TEXT_LENGTH),
        Field("currency", max_length=10),
        Field("company_location", max_length=MAX_TEXT_LENGTH),
    ),
    key=LISTING_KEY,
    id="listing_id",
)

COMPANY_DELTA = TableSpec(
    "company_delta",
    (
        Field("company_name", max_length=MAX_TEXT_LENGTH),
        Field("ticker", required=True, max_length=10),
        Field("is_delisted", "boolean", required=True),
        Field("category", max_length=MAX_TEXT_LENGTH),
        Field("currency", required=True, max_length=10),
        Field("company_location", max_length=MAX_TEXT_LENGTH),
        Field("exchange_name", required=True, max_length=100),
        Field("region_name", required=True, max_length=50),
        Field("industry_name", max_length=MAX_TEXT_LENGTH),
        Field("industry_sector", max_length=MAX_TEXT_LENGTH),
        Field("sic_industry", max_length=MAX_TEXT_LENGTH),
        Field("sic_sector", max_length=MAX_TEXT_LENGTH),
    ),
    key=LISTING_KEY,
)


# Dimensions and facts

DIM_TIME = TableSpec(
    "dim_time",
    (
        Field("time_id", "bigint", required=True),
        Field("calendar_date", "date", required=True),
        Field("day_of_week"),
        Field("month_name"),
        Field("quarter_name"),
        Field("year_no", "int"),
    ),
    key=("calendar_date",),
    id="time_id",
)

DIM_COMPANIES = TableSpec(
    "dim_companies",
    (Field("company_id", "bigint", required=True), _LOADED_AT, *COMPANY_DELTA.fields),
    key=("company_id",),
    id="company_id",
)

FACT_CANDLES = TableSpec(
    "fact_candles",
    (
        Field("candle_id", "bigint", required=True),
        Field("company_id", "bigint", required=True, parent="dim_companies"),
        Field("volume", "bigint", required=True),
        *(Field(price, "double", required=True) for price in PRICE_COLUMNS),
        Field("epoch_ms", "bigint", required=True),
        Field("n_trades", "bigint", required=True),
        Field("is_otc", "boolean"),
        Field("batch_date", "date"),
        Field("time_id", "bigint", parent="dim_time"),
        _FILE_ID,
        Field("seq", "bigint"),
        _FINGERPRINT,
    ),
    key=SOURCE_RECORD_KEY,
    id="candle_id",
    dated_by="batch_date",
)

DIM_TOPICS = TableSpec(
    "dim_topics",
    (Field("topic_id", "bigint", required=True), Field("topic_name", required=True)),
    key=("topic_name",),
    id="topic_id",
)

DIM_NEWS = TableSpec(
    "dim_news",
    (
        Field("news_id", "bigint", required=True),
        Field("title", required=True),
        Field("url", required=True),
        Field("published_at", "timestamp_ntz", required=True),
        Field("authors", "array<string>"),
        Field("summary"),
        Field("source_name"),
        Field("sentiment_score", "double", required=True),
        Field("sentiment_label", required=True),
        Field("time_id", "bigint", parent="dim_time"),
        _FILE_ID,
        Field("seq", "bigint"),
        Field("batch_date", "date"),
        _FINGERPRINT,
    ),
    key=SOURCE_RECORD_KEY,
    id="news_id",
    dated_by="batch_date",
)

FACT_NEWS_TOPICS = TableSpec(
    "fact_news_topics",
    (
        Field("news_topic_id", "bigint", required=True),
        Field("news_id", "bigint", required=True, parent="dim_news"),
        Field("entry_no", "int"),
        Field("topic_id", "bigint", required=True, parent="dim_topics"),
        Field("relevance_score", "double", required=True),
        Field("batch_date", "date"),
    ),
    key=("news_id", "entry_no"),
    id="news_topic_id",
    dated_by="batch_date",
)

FACT_NEWS_COMPANIES = TableSpec(
    "fact_news_companies",
    (
        Field("news_company_id", "bigint", required=True),
        Field("news_id", "bigint", required=True, parent="dim_news"),
        Field("entry_no", "int"),
        Field("company_id", "bigint", required=True, parent="dim_companies"),
        Field("relevance_score", "double", required=True),
        Field("sentiment_score", "double", required=True),
        Field("sentiment_label", required=True),
        Field("batch_date", "date"),
    ),
    key=("news_id", "entry_no"),
    id="news_company_id",
    dated_by="batch_date",
)

MASTER_TABLES = (REGIONS, EXCHANGES, INDUSTRIES, SIC_INDUSTRIES, COMPANIES)
NEWS_FACTS = (FACT_NEWS_TOPICS, FACT_NEWS_COMPANIES)
NEWS_TABLES = (DIM_TOPICS, DIM_NEWS, *NEWS_FACTS)
WAREHOUSE_TABLES = (DIM_TIME, DIM_COMPANIES, FACT_CANDLES, *NEWS_TABLES)
ALL_TABLES = {spec.name: spec for spec in (*MASTER_TABLES, *WAREHOUSE_TABLES)}


# Daily load inputs (from a feed or the lake) and reject tables

BAR_BATCH = BAR_FEED.extended(
    _FILE_ID, _FINGERPRINT, key=SOURCE_RECORD_KEY, dated_by="batch_date"
)
NEWS_BATCH = NEWS_FEED.extended(
    _FILE_ID, _FINGERPRINT, key=SOURCE_RECORD_KEY, dated_by="batch_date"
)

REJECTED_BARS = BAR_BATCH.extended(_REJECT_REASON, name="rejected_bars")
REJECTED_NEWS = NEWS_BATCH.extended(_REJECT_REASON, name="rejected_news")

REJECTED_TAGS = TableSpec(
    "rejected_tags",
    (
        _FILE_ID,
        *_ARRIVAL_FIELDS,
        Field("entry_no", "int"),
        Field("entry_json"),
        _REJECT_REASON,
    ),
    key=(*SOURCE_RECORD_KEY, "entry_no"),
    dated_by="batch_date",
)

REJECTED_MENTIONS = replace(REJECTED_TAGS, name="rejected_mentions")

REJECT_TABLES = (REJECTED_BARS, REJECTED_NEWS, REJECTED_TAGS, REJECTED_MENTIONS)

# Fully processed news pages, with each landed file's modification time as of that run.
LOADED_PAGES = TableSpec(
    "loaded_pages",
    (LANDED_FILES.field("file_id"), LANDED_FILES.field("modified_at")),
    key=("file_id", "modified_at"),
)
