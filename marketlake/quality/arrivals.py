"""Checks for late-arriving, changed and missing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.domain.bars import with_trade_date
from marketlake.domain.feeds import (
    blanks_to_null,
    deduplicate_records,
    get_string_columns,
)
from marketlake.domain.news import published_date, with_published_at
from marketlake.functions.dates import utc_date
from marketlake.operators.days import build_calendar, collect_distinct_days
from marketlake.operators.dedupe import first_per_key
from marketlake.operators.joins import union_all
from marketlake.operators.rules import broken_rules
from marketlake.schemas import LISTING_KEY
from marketlake.sources import landing
from marketlake.sources.payloads import ARRAY_PAYLOADS, json_array_status

# Inclusive time range (HHmm) requested from the provider for each page of a day's news.
REQUEST_WINDOWS = {1: ("0000", "2359"), 2: ("0000", "1200"), 3: ("1201", "2359")}


def audit_files(landed_files: DataFrame) -> DataFrame:
    """Return each landed JSON file's status and whether a newer one in its folder supersedes it."""
    files = landed_files.filter(F.col("feed").isin(*ARRAY_PAYLOADS))
    is_finished = landing.is_finished()
    statuses = files.withColumn(
        "state", json_array_status(F.col("feed"), F.col("body"))
    ).select(
        "file_id",
        "feed",
        F.when(is_finished, F.col("state.status")).otherwise("ignored").alias("status"),
        F.when(is_finished, F.col("state.length")).alias("n_records"),
    )
    latest = landing.newest_in_folders(files).select(
        "file_id", F.lit(True).alias("is_newest")
    )
    is_superseded = (F.col("status") != "ignored") & F.col("is_newest").isNull()
    audited = statuses.join(latest, "file_id", "left").withColumn(
        "is_overtaken", is_superseded
    )
    return audited.drop("is_newest")


def plan_request_windows(
    news_feed: DataFrame, page_limit: int = landing.PAGE_LIMIT
) -> DataFrame:
    """Return the request parameters and matching item count for each batch date and page."""
    hhmm = F.substring("time_published", 10, 4)
    n_per_page = F.array(
        *(F.count_if(hhmm.between(*bounds)) for bounds in REQUEST_WINDOWS.values())
    )
    counts = (
        with_published_at(deduplicate_records(news_feed))
        .groupBy(published_date().alias("batch_date"))
        .agg(n_per_page.alias("n_per_page"))
    )
    date_prefix = F.date_format("batch_date", "yyyyMMdd'T'")
    pages = [
        F.struct(
            F.lit(page_no).alias("page_no"),
            F.date_add("batch_date", 1).alias("run_date"),
            F.date_format("batch_date", "yyyy_MM_dd").alias("file_label"),
            F.concat(date_prefix, F.lit(start_time)).alias("time_from"),
            F.concat(date_prefix, F.lit(end_time)).alias("time_to"),
            F.zeroifnull(F.col("n_per_page")[index]).alias("n_items"),
        )
        for index, (page_no, (start_time, end_time)) in enumerate(
            REQUEST_WINDOWS.items()
        )
    ]
    return (
        news_feed.select("batch_date")
        .distinct()
        .join(counts, "batch_date", "left")
        .select("batch_date", F.inline(F.array(*pages)))
        .withColumn("at_limit", F.col("n_items") >= page_limit)
    )


def unknown_tickers(
    bar_feed: DataFrame,
    news_feed: DataFrame,
    companies: DataFrame,
    company_feed: DataFrame,
) -> DataFrame:
    """Count bars and news entries for each ticker missing from the company dimension.

    `in_company_feed` indicates whether the ticker appears in the company feed.
    """
    bars = deduplicate_records(bar_feed).select(
        "ticker", "batch_date", F.lit(True).alias("is_bar")
    )
    ticker_arrays = deduplicate_records(
        news_feed.select("seq", "batch_date", "ticker_sentiment.ticker")
    )
    entries = ticker_arrays.select(F.explode("ticker"), "batch_date", F.lit(False))
    listed_tickers = (
        company_feed.select("ticker")
        .distinct()
        .withColumn("in_company_feed", F.lit(True))
    )
    return (
        bars.union(entries)
        .dropna(subset="ticker")
        .groupBy("ticker")
        .agg(
            F.count_if("is_bar").alias("n_bars"),
            F.count_if(~F.col("is_bar")).alias("n_entries"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
        .join(companies.select("ticker").distinct(), "ticker", "left_anti")
        .join(listed_tickers, "ticker", "left")
        .fillna({"in_company_feed": False})
    )


def find_missing_days(candles: DataFrame, companies: DataFrame) -> DataFrame:
    """Find gaps in each ticker's candles, counting only days on which any ticker traded."""
    dated_candles = with_trade_date(candles)
    window = Window.partitionBy("ticker").orderBy("day_no")
    return (
        dated_candles.select("company_id", "trade_date")
        .distinct()
        .join(companies.select("company_id", "ticker"), "company_id")
        .select("ticker", "trade_date")
        .distinct()
        .join(_build_calendar(dated_candles, "trade_date"), "trade_date")
        .select(
            "ticker",
            F.lag("next_day").over(window).alias("gap_start"),
            F.col("previous_day").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(window) - 1)
            .cast("bigint")
            .alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )


def count_arrival_delays(
    bar_feed: DataFrame, news_feed: DataFrame, candles: DataFrame
) -> DataFrame:
    """Count each table's rows by the delay in days between event date and batch date."""

    def compute_delays(table_name: str, df: DataFrame, event_date: Column) -> DataFrame:
        delay = F.datediff("batch_date", event_date)
        return df.select(
            F.lit(table_name).alias("table_name"), delay.alias("delay_days")
        )

    trade_date = utc_date(F.col("epoch_ms"))
    delays = union_all(
        [
            compute_delays("bar_feed", deduplicate_records(bar_feed), trade_date),
            compute_delays(
                "news_feed",
                deduplicate_records(with_published_at(news_feed)),
                published_date(),
            ),
            compute_delays("fact_candles", candles, trade_date),
        ]
    )
    counts = delays.groupBy("table_name", "delay_days").agg(
        F.count("*").alias("n_rows")
    )
    table_total = F.sum("n_rows").over(Window.partitionBy("table_name"))
    return counts.withColumn("share", F.col("n_rows") / table_total)


def diff_snapshots(company_feed: DataFrame) -> DataFrame:
    """Return the listings added, removed or changed between consecutive company snapshots."""
    key = ["batch_date", *LISTING_KEY]
    value_columns = sorted(
        name for name in get_string_columns(company_feed) if name not in key
    )
    cleaned = blanks_to_null(company_feed).dropna(subset=LISTING_KEY)
    snapshot_dates = _build_calendar(company_feed, "batch_date")
    listings = first_per_key(cleaned, key, ["seq"]).join(snapshot_dates, "batch_date")

    # Each listing is compared twice: as the new row in its snapshot and the old row in the next.
    comparison_dates = F.array(
        F.when(F.col("previous_day").isNotNull(), F.col("batch_date")),
        F.col("next_day"),
    )
    versions = listings.select(
        *LISTING_KEY,
        F.struct(*value_columns).alias("fields"),
        F.posexplode(comparison_dates).alias("age", "batch_date"),
    )
    version_pairs = (
        versions.dropna(subset="batch_date")
        .groupBy(*key)
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("fields"))).alias("new"),
            F.max(F.when(F.col("age") == 1, F.col("fields"))).alias("old"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    change_flags = {
        name: (change_kind == "changed") & ~old[name].eqNullSafe(new[name])
        for name in value_columns
    }
    return version_pairs.select(
        *key,
        change_kind.alias("change_kind"),
        broken_rules(change_flags).alias("changed_fields"),
    ).dropna(subset="change_kind")


def _build_calendar(df: DataFrame, column: str) -> DataFrame:
    return build_calendar(df.sparkSession, collect_distinct_days(df, column), column)
