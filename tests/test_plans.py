"""Check physical plans and row ordering, which row comparisons do not cover."""

import re

import pytest

from marketlake.catalog import QUERIES


def get_executed_plan(spark, sample_dir, name: str) -> str:
    return (
        QUERIES[name](spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_trend",
        "trend_crossovers",
        "ticker_risk_summary",
        "period_ohlc",
        "exponential_trend",
    ],
)
def test_price_queries_add_no_shuffles_beyond_daily_bars(spark, sample_dir, name):
    assert (
        get_executed_plan(spark, sample_dir, name).count("Exchange hashpartitioning")
        == 2
    )


def test_candle_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    scan = re.search(
        r"FileScan parquet \[candle_id.*",
        get_executed_plan(spark, sample_dir, "price_trend"),
    )
    assert "GreaterThan(close_price,0.0)" in scan.group()
    assert not re.search("vwap|volume|open_price", scan.group())


def test_news_by_source_deduplicates_before_shuffle_and_prunes_summary(
    spark, sample_dir
):
    plan = get_executed_plan(spark, sample_dir, "news_by_source")
    assert re.search(
        r"Exchange hashpartitioning\(seq.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "summary" not in plan


def test_rankings_use_top_k_optimizations(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        spark, sample_dir, "top_companies_by_volume"
    )
    assert "10, Partial" in get_executed_plan(spark, sample_dir, "top_movers_daily")


@pytest.mark.parametrize(
    "name",
    ["topic_price_effect", "sentiment_return_correlation", "news_before_price_jumps"],
)
def test_news_price_queries_use_equi_joins(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(spark, sample_dir, name)
    )


def test_exploded_arrays_are_not_broadcast_despite_small_size_estimate(
    spark, sample_dir
):
    assert "Broadcast" not in get_executed_plan(
        spark, sample_dir, "link_topics_by_title"
    )


@pytest.mark.parametrize(
    ("name", "column", "largest_first"),
    [
        ("avg_volume_by_sector", "avg_volume", True),
        ("top_companies_by_volume", "total_volume", True),
        ("news_by_source", "n_articles", True),
        ("daily_market_activity", "trade_date", False),
        ("news_by_hour", "hour_of_day", False),
    ],
)
def test_reports_are_sorted(spark, sample_dir, name, column, largest_first):
    values = [row[column] for row in QUERIES[name](spark, sample_dir).collect()]
    assert values == sorted(values, reverse=largest_first)
