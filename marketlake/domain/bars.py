"""Bar validation, conversion to candles, and deduplication to one bar per ticker and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.domain.companies import VersionRule, highest_version
from marketlake.domain.feeds import deduplicate_records
from marketlake.functions.dates import utc_date
from marketlake.functions.numbers import nearest_bigint
from marketlake.operators.dedupe import last_per_key
from marketlake.operators.joins import interval_join
from marketlake.operators.rules import filter_valid_rows, any_null, apply_rules
from marketlake.schemas import PRICE_COLUMNS

REQUIRED_COLUMNS = ("ticker", "volume", *PRICE_COLUMNS, "epoch_ms", "n_trades")

# The analyses hold each task's bars in memory, where they take many times their shuffle size.
BARS_PER_TASK = 250_000


def validate_bars(
    feed: DataFrame, companies: DataFrame, version: VersionRule = highest_version
) -> DataFrame:
    """Deduplicate bars and add `company_id` and `reject_reason`. Plausibility is not checked."""
    return apply_rules(
        version(deduplicate_records(feed), companies),
        {
            "unknown_ticker": F.col("ticker").isNotNull()
            & F.col("company_id").isNull(),
            "incomplete": any_null(REQUIRED_COLUMNS),
            "volume_out_of_range": nearest_bigint(F.col("volume")).isNull(),
        },
    )


def to_candles(validated: DataFrame) -> DataFrame:
    """Return the valid bars, rounding `volume` to an integer and defaulting `is_otc` to false."""
    candles = filter_valid_rows(validated).withColumn(
        "volume", nearest_bigint(F.col("volume"))
    )
    return candles.fillna({"is_otc": False})


def with_trade_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_date", utc_date(F.col("epoch_ms")))


def daily_bars(candles: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the last loaded candle with a positive close for each `ticker` and `trade_date`.

    Re-sent candles are deduplicated before any shuffle or join, so a ticker's row count is bounded
    by the number of dates. Downstream windows reuse the single shuffle and sort by ticker.
    The candles are counted first so that larger inputs get more partitions, not larger ones.
    """
    n_cores = candles.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(candles.count() / BARS_PER_TASK), n_cores)
    valid_candles = with_trade_date(candles.filter(F.col("close_price") > 0))
    by_ticker = (
        last_per_key(valid_candles, ["company_id", "trade_date"], ["candle_id"])
        .join(companies.select("company_id", "ticker"), "company_id")
        .repartition(n_partitions, "ticker")
    )
    bars = last_per_key(by_ticker, ["ticker", "trade_date"], ["candle_id"])
    return bars.select("ticker", "trade_date", *PRICE_COLUMNS, "volume", "n_trades")


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `daily_return` and `previous_date` from the prior bar; null on a ticker's first bar."""
    window = ticker_window()
    return bars.withColumns(
        {
            "daily_return": F.col("close_price") / F.lag("close_price").over(window)
            - 1,
            "previous_date": F.lag("trade_date").over(window),
        }
    )


def with_next_return(events: DataFrame, bars: DataFrame) -> DataFrame:
    """Add `next_return`, the return of the ticker's first bar after the event's `published_date`.

    Events are dropped if there is no such bar, or if it is the ticker's first and so has no return.
    """
    bounds = ("previous_date", "trade_date")
    returns = with_returns(bars).select(
        "ticker", *bounds, F.col("daily_return").alias("next_return")
    )
    return interval_join(events, returns, "ticker", "published_date", *bounds).drop(
        *bounds
    )
