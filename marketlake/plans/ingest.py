"""Ingest landed files into the lake.

Each job takes a DataFrame of landed files, which `sources.landing.read_landing` builds from the
landing folders, and returns the published records, read back from the lake.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.operators.days import (
    distinct_days_agg,
    collect_distinct_days,
    is_in_days,
)
from marketlake.operators.dedupe import last_per_key
from marketlake.operators.joins import union_all
from marketlake.schemas import Field, TableSpec
from marketlake.sources import files, landing, payloads, provider_parquet
from marketlake.sources.lake import Lake
from marketlake.sources.payloads import (
    Payload,
    select_files,
    parse_files,
    select_records,
)
from marketlake.sources.scratch import held, held_with_summary, materialize

logger = logging.getLogger(__name__)

PUBLISHED_PAYLOADS = (payloads.NEWS, payloads.BARS, payloads.COMPANIES)

_FOLDER_KEYWORDS = {"ohlc": payloads.BARS, "bars": payloads.BARS, "news": payloads.NEWS}

# One row per processed version of a landed file. `n_records` is null if it was unreadable.
FILE_LOG = TableSpec(
    "files",
    (
        Field("file_id", "bigint", required=True),
        Field("feed", required=True),
        Field("folder", required=True),
        Field("file_name", required=True),
        Field("batch_date", "date", required=True),
        Field("modified_at", "timestamp_ntz", required=True),
        Field("status", required=True),
        Field("n_records", "bigint"),
        Field("page_no", "int"),
    ),
    key=("file_id", "modified_at"),
)

UNREADABLE_LINES = TableSpec(
    "unreadable_lines",
    (
        Field("file_id", "bigint", required=True),
        Field("folder", required=True),
        Field("file_name", required=True),
        Field("line_no", "int", required=True),
        Field("unreadable_line", required=True),
    ),
    key=("file_id", "line_no"),
)

# Overwrite scopes: publishing replaces lake records that match an incoming file on these columns.
_DATE_SCOPE = ("batch_date",)
_FOLDER_DATE_SCOPE = ("batch_date", "folder")
_FILE_SCOPE = ("batch_date", "folder", "file_name")


@dataclass(frozen=True)
class PublishResult:
    """The `files` processed by a run, in the `FILE_LOG` schema, and their published `records`."""

    files: DataFrame
    records: DataFrame


def ingest_files(lake: Lake, landed: DataFrame, payload: Payload) -> DataFrame:
    """Publish all of a feed's files, overwriting existing data for their batch dates."""
    parsed = parse_files(landing.files_of_feed(landed, payload.feed), payload)
    return _publish(lake, payload, parsed, _DATE_SCOPE).records


def publish_newest(lake: Lake, landed: DataFrame, payload: Payload) -> PublishResult:
    """Publish a feed's latest file in each folder, leaving records from other files unchanged."""
    parsed = parse_files(landing.newest_files(landed, payload.feed), payload)
    return _publish(lake, payload, parsed, _FILE_SCOPE)


def publish_news_days(
    lake: Lake, landed: DataFrame, page_limit: int = landing.PAGE_LIMIT
) -> PublishResult:
    """Publish the selected news pages per folder and date, overwriting the previous selection."""
    parsed = parse_files(
        landing.files_of_feed(landed, payloads.NEWS.feed), payloads.NEWS
    )
    page_filter = partial(landing.choose_pages, page_limit=page_limit)
    return _publish(lake, payloads.NEWS, parsed, _FOLDER_DATE_SCOPE, page_filter)


def import_provider_lake(lake: Lake, source_path: str) -> None:
    """Publish the Parquet files under `source_path`, which use the providers' column names.

    A top-level folder is imported as bars if its name contains `ohlc` or `bars`, and as news if it
    contains `news`. A file's batch date is the last YYYY_MM_DD in its path. Each file is read with
    its own schema and is never modified. The import is idempotent.
    """
    for name in files.list_names(lake.spark, source_path):
        payload = next(
            (
                kind
                for keyword, kind in _FOLDER_KEYWORDS.items()
                if keyword in name.lower()
            ),
            None,
        )
        if payload is None:
            logger.warning("%s holds neither bars nor news, and is not imported", name)
            continue
        source_files = landing.read_folder(
            lake.spark, f"{source_path.rstrip('/')}/{name}", f"imported/{name}"
        )
        source_files = source_files.withColumn("feed", F.lit(payload.feed))
        # An imported news file combines a full day's pages. Log it as a whole-day file so that it
        # is exempt from the page limit.
        page_no = F.lit(landing.WHOLE_DAY_PAGE if payload is payloads.NEWS else None)
        with_page_no = methodcaller("withColumn", "page_no", page_no)
        with provider_parquet.parsed_files(source_files, payload) as parsed:
            _publish(lake, payload, parsed, _FILE_SCOPE, with_page_no)


def convert_staged_companies(lake: Lake, landed: landing.Landing) -> DataFrame:
    """Publish each folder's latest staged company file and log its unreadable lines."""
    payload = payloads.STAGED_COMPANIES
    latest_files, lines = landing.newest_lines(lake.spark, landed, payload.feed)
    with held(payloads.parse_lines(lines, payload)) as parsed:
        is_readable = F.col("unreadable_line").isNull()
        overwrite_keys = latest_files.select(*_FILE_SCOPE)
        days = collect_distinct_days(latest_files, "batch_date")
        unreadable_log = lake.log(payload.feed, UNREADABLE_LINES)
        records, _ = run_concurrently(
            lambda: lake.replace_parts(
                payload, parsed.filter(is_readable), overwrite_keys, days
            ),
            lambda: unreadable_log.insert_missing(parsed.filter(~is_readable)),
        )
        return records


def publish_all_newest(lake: Lake, landed: DataFrame) -> DataFrame:
    """Publish each folder's latest news, bar and company file and return a per-folder report.

    `file_id` and `n_records` are null for a folder with no completed file. `n_records` is also
    null if the latest file is unreadable.
    """
    run_concurrently(
        *(
            partial(publish_newest, lake, landed, payload)
            for payload in PUBLISHED_PAYLOADS
        )
    )
    feeds = [payload.feed for payload in PUBLISHED_PAYLOADS]
    listing = landed.filter(F.col("feed").isin(feeds))
    logged_files = union_all(lake.log(feed, FILE_LOG).read() for feed in feeds)
    latest_files = logged_files.join(
        landing.newest_in_folders(listing), list(FILE_LOG.key), "left_semi"
    )
    folders = listing.select("feed", "folder").distinct()
    report = materialize(folders.join(latest_files, ["feed", "folder"], "left"))
    n_without_records = report.filter(F.zeroifnull("n_records") == 0).count()
    if n_without_records:
        logger.warning("%d folders had nothing to publish", n_without_records)
    return report


def get_unreadable_files(lake: Lake, feed: str) -> DataFrame:
    """Return files that were truncated, invalid JSON or missing the record array when last read."""
    latest_versions = last_per_key(
        lake.log(feed, FILE_LOG).read(), ["folder", "file_name"], ["modified_at"]
    )
    return latest_versions.filter(F.col("n_records").isNull())


def get_published_files(lake: Lake, feed: str, days: Sequence[str]) -> DataFrame:
    """Return the log entry of each file's latest readable version for the given batch dates."""
    logged_files = (
        lake.log(feed, FILE_LOG).read().filter(is_in_days("batch_date", days))
    )
    return last_per_key(
        logged_files.dropna(subset="n_records"), _FILE_SCOPE, ["modified_at"]
    )


def _publish(
    lake: Lake,
    payload: Payload,
    parsed: DataFrame,
    scope: Sequence[str],
    file_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> PublishResult:
    """Log all files and publish the readable ones. Unreadable files are never treated as empty."""
    n_records = F.col("n_records")
    file_log = lake.log(payload.feed, FILE_LOG)
    summary_exprs = {
        "days": distinct_days_agg(F.when(n_records >= 0, F.col("batch_date"))),
        "filled_days": distinct_days_agg(F.when(n_records > 0, F.col("batch_date"))),
        "n_unreadable": F.count_if(n_records.isNull()),
    }
    with held_with_summary(parsed, summary_exprs) as (parsed, summary):
        records = select_records(file_filter(parsed))
        processed_files = select_files(parsed)

        def write_records() -> DataFrame:
            if scope != _DATE_SCOPE:
                overwrite_keys = processed_files.dropna(subset="n_records").select(
                    *scope
                )
                return lake.replace_parts(
                    payload, records, overwrite_keys, summary["days"]
                )
            lake.replace_days(
                payload.spec, records, {*summary["days"]} - {*summary["filled_days"]}
            )
            return lake.read(payload.spec, summary["days"])

        *results, _ = run_concurrently(
            lambda: materialize(processed_files),
            write_records,
            lambda: file_log.insert_missing(processed_files),
        )
    if n_unreadable := summary["n_unreadable"]:
        logger.error(
            "%d %s files are unreadable; see %s",
            n_unreadable,
            payload.feed,
            file_log.folder,
        )
    return PublishResult(*results)
