"""Scheduled jobs that load files from the landing folders through the lake into the warehouse.

A record is identified by its source file and position. When a file is rewritten, unchanged
records keep their rows and ids, and the rows of changed or removed records are soft-deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.operators.days import collect_distinct_days
from marketlake.operators.joins import (
    lookup_join,
    disable_broadcast,
    null_safe_anti_join,
)
from marketlake.operators.keys import with_new_ids
from marketlake.plans import ingest
from marketlake.plans.candles import load_bars
from marketlake.plans.load_report import LoadReport
from marketlake.plans.master_data import refresh_master_data
from marketlake.plans.news import load_news
from marketlake.schemas import (
    DIM_NEWS,
    FACT_CANDLES,
    LOADED_PAGES,
    NEWS_FACTS,
    SOURCE_RECORD_KEY,
    TableSpec,
)
from marketlake.sources import payloads
from marketlake.sources.lake import Lake
from marketlake.sources.landing import (
    PAGE_LIMIT,
    Landing,
    choose_pages,
    chosen_files,
    read_landing,
)
from marketlake.sources.payloads import Payload
from marketlake.sources.scratch import held, materialize
from marketlake.sources.warehouse import Warehouse

_FOLDER_DAY = ["folder", "batch_date"]


def run_master_files(
    warehouse: Warehouse, landing: Landing, run_date: date
) -> list[LoadReport]:
    """Run the monthly master data load on each folder's latest market and company file."""

    def ingest_feed(payload: Payload) -> DataFrame:
        records = _publish_newest(warehouse, landing, payload).records
        arrival_order = ["batch_date", "folder", "file_name", "item_no"]
        return materialize(with_new_ids(records, "seq", arrival_order))

    markets, companies = run_concurrently(
        lambda: ingest_feed(payloads.MARKETS), lambda: ingest_feed(payloads.COMPANIES)
    )
    return refresh_master_data(warehouse, markets, companies, run_date)


def run_bar_files(warehouse: Warehouse, landing: Landing) -> LoadReport:
    """Run the daily price load on each folder's latest bar file. An empty file loads no rows."""
    published = _publish_newest(warehouse, landing, payloads.BARS)
    return _load_bar_files(
        warehouse, published.files.dropna(subset="n_records"), published.records
    )


def run_news_files(
    warehouse: Warehouse,
    landing: Landing,
    since: date | None = None,
    page_limit: int = PAGE_LIMIT,
) -> list[LoadReport]:
    """Run the daily news load for each folder and date with new or modified pages, even late ones.

    Files for other dates are not opened. `since` is the earliest batch date to consider.
    """
    loaded_pages = warehouse.table(LOADED_PAGES)

    def filter_changed_days(listing: DataFrame) -> DataFrame:
        listing = listing.filter(F.col("batch_date") >= since) if since else listing
        changed = null_safe_anti_join(listing, loaded_pages.read(), LOADED_PAGES.key)
        return listing.join(changed.select(_FOLDER_DAY), _FOLDER_DAY, "left_semi")

    pages = chosen_files(
        warehouse.spark, landing, payloads.NEWS.feed, filter_changed_days
    )
    published = ingest.publish_news_days(warehouse.lake, pages, page_limit)
    # Skip soft deletes for a folder and date with an unreadable page: its articles may be current.
    unreadable_files = published.files.filter(F.isnull("n_records"))
    complete_day_files = null_safe_anti_join(
        published.files, unreadable_files, _FOLDER_DAY
    )
    reports = _load_pages(warehouse, complete_day_files, published.records)
    loaded_pages.insert_missing(published.files)
    return reports


def load_lake(
    warehouse: Warehouse,
    lake: Lake,
    first_day: date = date.min,
    last_day: date = date.max,
    page_limit: int = PAGE_LIMIT,
) -> list[LoadReport]:
    """Load bars and news from the lake, reading only `first_day` through `last_day`.

    This backfills files that were superseded before the daily run processed them. Already loaded
    records are skipped, so ranges may overlap and an interrupted load can safely be rerun.
    """

    def get_days_in_range(payload: Payload) -> list[str]:
        return [
            day
            for day in lake.days(payload.spec)
            if str(first_day) <= day <= str(last_day)
        ]

    bar_days = get_days_in_range(payloads.BARS)
    news_days = get_days_in_range(payloads.NEWS)
    bars = lake.read(payloads.BARS.spec, bar_days)
    items = lake.read(payloads.NEWS.spec, news_days)

    def load_bar_days() -> list[LoadReport]:
        return [_load_bar_files(warehouse, bars, bars)] if bar_days else []

    def load_news_days() -> list[LoadReport]:
        if not news_days:
            return []
        pages = ingest.get_published_files(lake, payloads.NEWS.feed, news_days)
        return _load_pages(warehouse, items, choose_pages(items, page_limit, pages))

    return [
        report
        for reports in run_concurrently(load_bar_days, load_news_days)
        for report in reports
    ]


def _publish_newest(
    warehouse: Warehouse, landing: Landing, payload: Payload
) -> ingest.PublishResult:
    if isinstance(landing, str):
        landing = read_landing(warehouse.spark, landing, payload.feed, newest_only=True)
    return ingest.publish_newest(warehouse.lake, landing, payload)


def _load_bar_files(
    warehouse: Warehouse, files: DataFrame, records: DataFrame
) -> LoadReport:
    bars = _as_batch(records, payloads.BARS)
    _soft_delete_stale_rows(warehouse, FACT_CANDLES, files, bars)
    return load_bars(warehouse, bars)


def _load_pages(
    warehouse: Warehouse, files: DataFrame, records: DataFrame
) -> list[LoadReport]:
    items = _as_batch(records, payloads.NEWS)
    _soft_delete_stale_rows(warehouse, DIM_NEWS, files, items, NEWS_FACTS)
    return load_news(warehouse, items)


def _as_batch(records: DataFrame, payload: Payload) -> DataFrame:
    return records.withColumns(
        {"seq": F.col("item_no"), "fingerprint": payload.fingerprint()}
    )


def _soft_delete_stale_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    files: DataFrame,
    batch: DataFrame,
    dependent_facts: Sequence[TableSpec] = (),
) -> None:
    """Soft-delete rows from `files` that are changed or absent in `batch`, dependent facts first."""
    files = materialize(files.select("file_id", "batch_date").distinct())
    days = collect_distinct_days(files, "batch_date")
    existing = warehouse.read(spec, days).dropna(subset="file_id")
    file_rows = lookup_join(
        existing, files.select("file_id"), ["file_id"], "seq", "left_semi"
    )
    stale_rows = file_rows.join(
        disable_broadcast(batch), [*SOURCE_RECORD_KEY, "fingerprint"], "left_anti"
    )
    with held(stale_rows.select(spec.id)) as stale_ids:
        if stale_ids.isEmpty():
            return
        for fact_table in map(warehouse.table, dependent_facts):
            fact_table.retire(
                fact_table.read(days).join(stale_ids, spec.id, "left_semi")
            )
        warehouse.table(spec).retire(stale_ids)
