"""Multi-day feed loads, backfills, and reports on the loaded data.

A date range is processed as a single batch, so cost scales with rows, not with the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.concurrency import run_concurrently
from marketlake.domain.companies import current_version_then, highest_version_then
from marketlake.operators.days import collect_distinct_days, is_in_days
from marketlake.operators.joins import (
    lookup_join,
    disable_broadcast,
    union_all,
    null_safe_anti_join,
)
from marketlake.operators.rules import REASON
from marketlake.plans import company_dimension
from marketlake.plans.candles import load_bars
from marketlake.plans.load_report import LoadReport
from marketlake.plans.master_data import MasterLoad
from marketlake.plans.news import load_news
from marketlake.schemas import SOURCE_RECORD_KEY
from marketlake.sources.warehouse import Warehouse


def run_daily_loads(
    warehouse: Warehouse,
    bars: DataFrame,
    news: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
) -> list[str]:
    """Load bars and news from `first_day` through `last_day` and return their batch dates."""
    in_range = F.expr(f"batch_date BETWEEN DATE'{first_day}' AND DATE'{last_day}'")
    bars, news = bars.filter(in_range), news.filter(in_range)
    days, *_ = run_concurrently(
        lambda: get_batch_dates(bars, news),
        lambda: load_news(warehouse, news),
        lambda: load_bars(warehouse, bars),
    )
    return days


def replay_history(
    warehouse: Warehouse,
    markets: DataFrame,
    companies: DataFrame,
    bars: DataFrame,
    news: DataFrame,
    run_date: date,
) -> list[LoadReport]:
    """Backfill all twelve tables as if master data, bars and news had been loaded day by day.

    Master rows use their batch date as `loaded_at`, and each fact references the company version
    as of its batch date. Facts whose company arrives later are rejected, as in a daily run.
    Staged and rejected master rows are stored under `run_date`.
    """
    reports = MasterLoad(warehouse, run_date, backfill=True).load_all(
        markets, companies
    )

    loaded_on_batch_date = is_in_days("to_date(loaded_at)", get_batch_dates(companies))
    listings = warehouse.read(schemas.COMPANIES).filter(loaded_on_batch_date)
    versions = company_dimension.join_lookup_names(listings, warehouse)
    reports.append(company_dimension.append_versions(warehouse, versions, run_date))

    bar_report, news_reports = run_concurrently(
        lambda: load_bars(warehouse, bars, highest_version_then),
        lambda: load_news(warehouse, news, current_version_then),
    )
    return [*reports, bar_report, *news_reports]


def get_batch_dates(*feeds: DataFrame) -> list[str]:
    return collect_distinct_days(
        union_all(feed.select("batch_date") for feed in feeds), "batch_date"
    )


def summarize_loads(warehouse: Warehouse, days: list[str] | None = None) -> DataFrame:
    """Count the rows loaded into each table and the rejected records, per batch date.

    Imported history is excluded. A rejected record that was later loaded doesn't count as dropped.
    """
    candles = warehouse.read(schemas.FACT_CANDLES, days).filter(
        F.col("seq").isNotNull()
    )
    articles = warehouse.read(schemas.DIM_NEWS, days).filter(F.col("seq").isNotNull())
    rejected_bars = warehouse.read(schemas.REJECTED_BARS, days)
    rejected_news = warehouse.read(schemas.REJECTED_NEWS, days)
    return count_rows_by_key(
        "batch_date",
        n_candles=candles,
        n_articles=articles,
        n_tags=warehouse.read(schemas.FACT_NEWS_TOPICS, days).dropna(subset="entry_no"),
        n_mentions=warehouse.read(schemas.FACT_NEWS_COMPANIES, days).dropna(
            subset="entry_no"
        ),
        n_bars_dropped=null_safe_anti_join(
            rejected_bars, disable_broadcast(candles), SOURCE_RECORD_KEY
        ),
        n_news_dropped=null_safe_anti_join(
            rejected_news, disable_broadcast(articles), SOURCE_RECORD_KEY
        ),
    )


def rejects_by_reason(warehouse: Warehouse) -> DataFrame:
    """Count rejected records per table and reason, with their first and last batch dates."""
    rejects = union_all(
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"), REASON, "batch_date"
        )
        for spec in schemas.REJECT_TABLES
    )
    return rejects.groupBy("table_name", REASON).agg(
        F.count("*").alias("n_rows"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )


def articles_with_fact_counts(warehouse: Warehouse) -> DataFrame:
    """Return the article dimension with per-article fact counts, `n_tags` and `n_mentions`."""
    counts = count_rows_by_key(
        "news_id",
        n_tags=warehouse.read(schemas.FACT_NEWS_TOPICS),
        n_mentions=warehouse.read(schemas.FACT_NEWS_COMPANIES),
    )
    articles = warehouse.read(schemas.DIM_NEWS).join(
        disable_broadcast(counts), "news_id", "left"
    )
    return articles.fillna(0, ["n_tags", "n_mentions"])


def trace_file_lineage(warehouse: Warehouse) -> DataFrame:
    """Map each candle, article and news fact loaded from a landed file to its source record."""
    candles, articles = (
        warehouse.read(spec).dropna(subset="file_id").withColumn("entry_no", F.lit(0))
        for spec in (schemas.FACT_CANDLES, schemas.DIM_NEWS)
    )
    source_keys = disable_broadcast(articles.select("news_id", *SOURCE_RECORD_KEY))
    tags, mentions = (
        warehouse.read(spec).join(source_keys, "news_id") for spec in schemas.NEWS_FACTS
    )
    tags = lookup_join(
        tags, warehouse.read(schemas.DIM_TOPICS), ["topic_id"], spread_by="news_id"
    )

    def select_lineage(
        spec: schemas.TableSpec, df: DataFrame, measure_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            F.lit(spec.name).alias("table_name"),
            "file_id",
            F.col("seq").cast("int").alias("item_no"),
            "entry_no",
            "batch_date",
            F.col(spec.id).alias("row_id"),
            *extra_cols,
            F.col(measure_col).alias("measure"),
        )

    news_fact_cols = ("relevance_score", "news_id")
    lineage = union_all(
        [
            select_lineage(schemas.FACT_CANDLES, candles, "close_price", "company_id"),
            select_lineage(schemas.DIM_NEWS, articles, "sentiment_score"),
            select_lineage(
                schemas.FACT_NEWS_TOPICS,
                tags,
                *news_fact_cols,
                "topic_id",
                "topic_name",
            ),
            select_lineage(
                schemas.FACT_NEWS_COMPANIES, mentions, *news_fact_cols, "company_id"
            ),
        ]
    )
    trailing_cols = ["news_id", "company_id", "topic_id", "topic_name", "measure"]
    return lineage.select(
        *(name for name in lineage.columns if name not in trailing_cols), *trailing_cols
    )


def count_rows_by_key(key: str, **dfs: DataFrame) -> DataFrame:
    """Count rows per key in a single shuffle, returning one count column per input DataFrame."""
    combined = union_all(
        df.select(key, F.lit(name).alias("counted")) for name, df in dfs.items()
    )
    counts = [F.count_if(F.col("counted") == name).alias(name) for name in dfs]
    return combined.groupBy(key).agg(*counts)
