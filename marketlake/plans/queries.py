"""Dry-run entry points that run each load against a directory of extracts.

A dry run executes the real job in a sandbox seeded with the directory's stored tables and returns
the job's output. The input directory is never modified.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.concurrency import run_concurrently
from marketlake.functions.dates import timestamp_ntz_literal
from marketlake.operators.joins import lookup_join, disable_broadcast, union_all
from marketlake.plans import (
    calendar,
    candles,
    company_dimension,
    daily,
    file_runs,
    ingest,
    master_data,
    news,
    news_repair,
    provision,
)
from marketlake.plans.master_data import MasterLoad
from marketlake.schemas import (
    CANDLE_VALUE_COLUMNS,
    DAILY_FEEDS,
    MASTER_FEEDS,
    TableSpec,
)
from marketlake.sources import payloads
from marketlake.sources.dataset import Dataset
from marketlake.sources.payloads import Payload
from marketlake.sources.scratch import materialize, new_scratch_path
from marketlake.sources.warehouse import Warehouse

# Warehouse-wide jobs


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the twelve tables, import historical data, and return each table's row count."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    provision.create_tables(warehouse, Dataset(spark, data_dir))
    return provision.row_counts(warehouse, schemas.ALL_TABLES.values())


def run_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bar and news batches and return inserted and rejected counts per batch date."""
    data, warehouse = _open_sandbox(spark, data_dir)
    return daily.summarize_loads(
        warehouse, daily.run_daily_loads(warehouse, *map(data.read, DAILY_FEEDS))
    )


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both daily feeds and summarize rejected bars, news items and entries by reason."""
    data, warehouse = _open_sandbox(spark, data_dir)
    daily.run_daily_loads(warehouse, *map(data.read, DAILY_FEEDS))
    return daily.rejects_by_reason(warehouse)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both daily feeds and return the row count of each dimension and fact table."""
    data, warehouse = _open_sandbox(spark, data_dir)
    daily.run_daily_loads(warehouse, *map(data.read, DAILY_FEEDS))
    return provision.row_counts(warehouse, schemas.WAREHOUSE_TABLES)


def replay_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all four feeds as of each day and return row counts per table and load date.

    `load_date` is null for topics, which have no date, and for existing rows that lack one.
    """
    data, warehouse = _open_sandbox(spark, data_dir)
    feeds = map(data.read, MASTER_FEEDS + DAILY_FEEDS)
    daily.replay_history(warehouse, *feeds, _next_run_date(data, *MASTER_FEEDS))
    return provision.rows_by_load_date(warehouse, schemas.ALL_TABLES.values())


# Master data


def refresh_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load on the market and company feeds and return the company delta."""
    data, warehouse = _open_sandbox(spark, data_dir)
    run_date = _next_run_date(
        data, *MASTER_FEEDS, schemas.COMPANIES, schemas.DIM_COMPANIES
    )
    master_data.refresh_master_data(warehouse, *map(data.read, MASTER_FEEDS), run_date)
    return warehouse.company_deltas.read(run_date).select(schemas.COMPANY_DELTA.columns)


def master_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load on the latest landed files and return the company delta."""
    data, warehouse = _open_sandbox(spark, data_dir)
    run_date = _next_run_date(
        data, schemas.LANDED_FILES, schemas.COMPANIES, schemas.DIM_COMPANIES
    )
    file_runs.run_master_files(warehouse, data.read(schemas.LANDED_FILES), run_date)
    return warehouse.company_deltas.read(run_date).select(schemas.COMPANY_DELTA.columns)


def build_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the market feed and return the regions table with new rows flagged."""
    return _build_master_table(
        spark, data_dir, schemas.REGIONS, schemas.MARKET_FEED, MasterLoad.load_regions
    )


def build_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the market feed and return the exchanges table with new rows flagged."""
    load = MasterLoad.load_exchanges
    exchanges = _build_master_table(
        spark, data_dir, schemas.EXCHANGES, schemas.MARKET_FEED, load
    )
    return exchanges.select("exchange_id", "exchange_name", "region_id", "is_new")


def build_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company feed and return the industries table with new rows flagged."""
    load = MasterLoad.load_industries
    return _build_master_table(
        spark, data_dir, schemas.INDUSTRIES, schemas.COMPANY_FEED, load
    )


def build_sic_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company feed and return the SIC table with new rows flagged."""
    load = MasterLoad.load_sic_industries
    return _build_master_table(
        spark, data_dir, schemas.SIC_INDUSTRIES, schemas.COMPANY_FEED, load
    )


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company feed using the existing lookup tables and return the new listings."""
    load = MasterLoad.load_companies
    listings = _build_master_table(
        spark, data_dir, schemas.COMPANIES, schemas.COMPANY_FEED, load
    )
    return _move_columns_first(
        listings.filter("is_new").drop("is_new"), "listing_id", *schemas.LISTING_KEY
    )


def merge_company_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's latest names, categories and locations, and return all stored listings."""
    data, warehouse = _open_sandbox(spark, data_dir)
    run_date = _next_run_date(data, schemas.COMPANY_FEED, schemas.COMPANIES)
    master_data.merge_company_updates(
        warehouse, data.read(schemas.COMPANY_FEED), run_date
    )
    return warehouse.read(schemas.COMPANIES).select(
        "listing_id",
        *schemas.LISTING_KEY,
        *master_data.UPDATABLE_COLUMNS,
        F.col("loaded_at")
        .eqNullSafe(timestamp_ntz_literal(run_date))
        .alias("was_updated"),
    )


def extract_company_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings from the latest load date, with foreign keys resolved to names."""
    data, warehouse = _open_sandbox(spark, data_dir)
    delta = company_dimension.extract_delta(
        warehouse, _last_load_date(data, schemas.COMPANIES)
    )
    return delta.select(schemas.COMPANY_DELTA.columns)


def load_dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest load date's delta to the company dimension and return the new versions."""
    data, warehouse = _open_sandbox(spark, data_dir)
    company_dimension.extract_delta(warehouse, _last_load_date(data, schemas.COMPANIES))
    company_dimension.append_delta(warehouse)
    existing = data.read(schemas.DIM_COMPANIES)
    return warehouse.read(schemas.DIM_COMPANIES).join(
        existing, "company_id", "left_anti"
    )


# Candles and news


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both daily feeds' dates to the calendar dimension and return it with new rows flagged."""
    data, warehouse = _open_sandbox(spark, data_dir)
    table = warehouse.table(schemas.DIM_TIME)
    table.replace(provision.read_history(data, schemas.DIM_TIME))
    before = table.read()
    calendar.add_dates(warehouse, daily.get_batch_dates(*map(data.read, DAILY_FEEDS)))
    return _mark_new(table.read(), before, "time_id")


def load_fact_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bar feed into the candle fact table and return the inserted rows."""
    data, warehouse = _open_sandbox(spark, data_dir)
    candles.load_bars(warehouse, data.read(schemas.BAR_FEED))
    loaded = warehouse.read(schemas.FACT_CANDLES).filter(F.col("seq").isNotNull())
    return loaded.select(
        "seq", "candle_id", "company_id", "batch_date", *CANDLE_VALUE_COLUMNS
    )


def merge_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar feed into the stored history and return one candle per ticker and day."""
    data, warehouse = _open_sandbox(spark, data_dir)
    candles.merge_corrections(warehouse, data.read(schemas.BAR_FEED))
    return warehouse.upsert_table(candles.DAILY_CANDLES).read().drop("seq", "candle_id")


def load_dim_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic dimension from the news feed and return it."""
    data, warehouse = _open_sandbox(spark, data_dir)
    news.add_topics(warehouse, data.read(schemas.NEWS_FEED))
    return warehouse.read(schemas.DIM_TOPICS)


def load_dim_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article dimension from the news feed and return it."""
    data, warehouse = _open_sandbox(spark, data_dir)
    with news.news_batch(warehouse, data.read(schemas.NEWS_FEED)) as batch:
        batch.load_articles()
    articles = warehouse.read(schemas.DIM_NEWS).drop(
        "time_id", "file_id", "fingerprint"
    )
    return _move_columns_first(articles, "seq", "news_id", "batch_date")


def load_fact_news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the news feed and return its topic facts with the article's `seq` and topic name."""
    data, warehouse = _open_sandbox(spark, data_dir)
    with news.news_batch(warehouse, data.read(schemas.NEWS_FEED)) as batch:
        run_concurrently(batch.load_topics, batch.load_articles)
        batch.load_tags()
    facts = _with_article_seq(warehouse, schemas.FACT_NEWS_TOPICS)
    return lookup_join(
        facts, warehouse.read(schemas.DIM_TOPICS), ["topic_id"], "news_id"
    ).select(
        "seq",
        "entry_no",
        "news_id",
        "topic_id",
        "topic_name",
        "relevance_score",
        "batch_date",
    )


def load_fact_news_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the news feed and return its company facts with the article's `seq`."""
    data, warehouse = _open_sandbox(spark, data_dir)
    with news.news_batch(warehouse, data.read(schemas.NEWS_FEED)) as batch:
        batch.load_articles()
        batch.load_mentions()
    return _move_columns_first(
        _with_article_seq(warehouse, schemas.FACT_NEWS_COMPANIES), "seq", "entry_no"
    )


def repair_news_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored news and return the surviving articles and facts with what each replaces."""
    warehouse = provision.create_sandbox(
        Dataset(spark, data_dir), provision.FULL_HISTORY
    )
    news_repair.repair_news(warehouse)
    return news_repair.get_surviving_rows(warehouse)


# Landed files


def bar_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily price load on the landed files and return the inserted candles."""
    data, warehouse = _open_sandbox(spark, data_dir)
    file_runs.run_bar_files(warehouse, data.read(schemas.LANDED_FILES))
    loaded = warehouse.read(schemas.FACT_CANDLES).filter(F.col("file_id").isNotNull())
    tickers = warehouse.read(schemas.DIM_COMPANIES).select("company_id", "ticker")
    return lookup_join(loaded, tickers, ["company_id"], spread_by="candle_id").select(
        "file_id",
        F.col("seq").cast("int").alias("item_no"),
        "batch_date",
        "ticker",
        "company_id",
        *CANDLE_VALUE_COLUMNS,
    )


def news_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily news load on the landed files and return loaded articles with fact counts."""
    data, warehouse = _open_sandbox(spark, data_dir)
    file_runs.run_news_files(warehouse, data.read(schemas.LANDED_FILES))
    return daily.articles_with_fact_counts(warehouse).select(
        "file_id",
        F.col("seq").cast("int").alias("item_no"),
        "batch_date",
        "url",
        "published_at",
        F.col("n_tags").alias("n_topic_facts"),
        F.col("n_mentions").alias("n_company_facts"),
    )


def lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily price and lake loads and return the new candles, articles and news facts.

    Each row identifies its source record. `measure` is the close price, the article's score
    or the entry's relevance.
    """
    data = Dataset(spark, data_dir)
    warehouse = provision.create_sandbox(data, provision.FULL_HISTORY)
    landed_files = data.read(schemas.LANDED_FILES)
    run_concurrently(
        lambda: ingest.ingest_files(warehouse.lake, landed_files, payloads.BARS),
        lambda: ingest.ingest_files(warehouse.lake, landed_files, payloads.NEWS),
    )
    file_runs.run_bar_files(warehouse, landed_files)
    file_runs.load_lake(warehouse, warehouse.lake)
    return daily.trace_file_lineage(warehouse)


def publish_newest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each folder's latest file and return its file ID and record count."""
    data, warehouse = _open_sandbox(spark, data_dir)
    report = ingest.publish_all_newest(warehouse.lake, data.read(schemas.LANDED_FILES))
    published = report.dropna(subset="file_id")
    return published.select("feed", "folder", "file_id", "batch_date", "n_records")


def ingest_company_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed company files into typed records."""
    return _ingest(spark, data_dir, payloads.COMPANIES)


def ingest_market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed market files into typed records."""
    return _ingest(spark, data_dir, payloads.MARKETS)


def ingest_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed bar files into typed records."""
    return _ingest(spark, data_dir, payloads.BARS)


def ingest_news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed news pages into typed records, preserving nested arrays."""
    return _ingest(spark, data_dir, payloads.NEWS)


def merge_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the news pages for each folder and batch date and return their items."""
    data, warehouse = _open_sandbox(spark, data_dir)
    return ingest.publish_news_days(
        warehouse.lake, data.read(schemas.LANDED_FILES)
    ).records.select(
        "file_id", "item_no", "folder", "batch_date", "page_no", "url", "time_published"
    )


def convert_staged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each folder's latest staged company file into typed records."""
    data, warehouse = _open_sandbox(spark, data_dir)
    records = ingest.convert_staged_companies(
        warehouse.lake, data.read(schemas.LANDED_FILES)
    )
    return records.select(
        "file_id", "line_no", "batch_date", *payloads.STAGED_COMPANIES.fields
    )


def _open_sandbox(spark: SparkSession, data_dir: str) -> tuple[Dataset, Warehouse]:
    data = Dataset(spark, data_dir)
    return data, provision.create_sandbox(data)


def _ingest(spark: SparkSession, data_dir: str, payload: Payload) -> DataFrame:
    data, warehouse = _open_sandbox(spark, data_dir)
    records = ingest.ingest_files(
        warehouse.lake, data.read(schemas.LANDED_FILES), payload
    )
    return records.select("file_id", "item_no", "batch_date", *payload.fields)


def _build_master_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    feed: TableSpec,
    load: Callable[[MasterLoad, DataFrame], object],
) -> DataFrame:
    data, warehouse = _open_sandbox(spark, data_dir)
    load(MasterLoad(warehouse, _next_run_date(data, feed)), data.read(feed))
    return _mark_new(warehouse.read(spec), data.read(spec), spec.id).drop("loaded_at")


def _mark_new(after: DataFrame, before: DataFrame, id_column: str) -> DataFrame:
    existing_ids = before.select(id_column, F.lit(False).alias("is_new"))
    return after.join(existing_ids, id_column, "left").fillna({"is_new": True})


def _with_article_seq(warehouse: Warehouse, fact_spec: TableSpec) -> DataFrame:
    articles = warehouse.read(schemas.DIM_NEWS).select("news_id", "seq")
    return (
        warehouse.read(fact_spec)
        .drop(fact_spec.id)
        .join(disable_broadcast(articles), "news_id")
    )


def _move_columns_first(rows: DataFrame, *names: str) -> DataFrame:
    return rows.select(*names, *(name for name in rows.columns if name not in names))


def _last_load_date(data: Dataset, *specs: TableSpec) -> date:
    """Return the latest load date across the given tables, or today if they are empty."""
    load_dates = union_all(
        data.read(spec).select(provision.load_date(spec)) for spec in specs
    )
    return load_dates.agg(F.max("load_date")).first()[0] or date.today()


def _next_run_date(data: Dataset, *specs: TableSpec) -> date:
    return _last_load_date(data, *specs) + timedelta(days=1)
