"""Verify that daily bars use bounded per-task memory as data volume grows. All tickers are synthetic."""

import pytest
from pyspark.sql import functions as F

from marketlake.analytics import prices
from marketlake.domain import bars
from marketlake.schemas import DIM_COMPANIES, FACT_CANDLES
from tests.builders import candle, frame, company_version

N_DAYS = 5
TICKERS_PER_TASK = 50
BARS_PER_TASK = N_DAYS * TICKERS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(bars, "BARS_PER_TASK", BARS_PER_TASK)


def build_daily_bars(n_tickers: int):
    companies = [company_version(i, f"T{i}") for i in range(n_tickers)]
    candles = [candle(i, i // N_DAYS, i % N_DAYS) for i in range(n_tickers * N_DAYS)]
    return bars.daily_bars(
        frame(FACT_CANDLES, candles), frame(DIM_COMPANIES, companies)
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_partition_size_stays_bounded_as_ticker_count_grows(spark):
    n_tickers = 4 * spark.sparkContext.defaultParallelism * TICKERS_PER_TASK
    ohlc_df = prices.period_ohlc(build_daily_bars(n_tickers)).withColumn(
        "task", F.spark_partition_id()
    )
    counts_df = ohlc_df.filter("period_kind = 'day'").groupBy("task").count()
    partition_sizes = [n_bars for _, n_bars in counts_df.collect()]
    assert sum(partition_sizes) == n_tickers * N_DAYS
    assert max(partition_sizes) < 2 * BARS_PER_TASK


def test_latest_daily_candle_is_selected_before_shuffle_without_hash_aggregate(capsys):
    plan = get_query_plan(build_daily_bars(3), capsys)
    assert "HashAggregate" not in plan
    assert "1, Partial" in plan.partition("Exchange hashpartitioning(company_id")[2]


def test_smoothing_reuses_ticker_shuffle_regardless_of_partition_count(capsys):
    plan = get_query_plan(
        prices.exponential_trend(build_daily_bars(20 * TICKERS_PER_TASK)), capsys
    )
    assert plan.count("Exchange hashpartitioning(ticker") == 1
