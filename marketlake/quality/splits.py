"""Detect stock splits that the stored price history has not been adjusted for.

Each day's bars are adjusted as of the day they are fetched, and older days are never refetched.
A split therefore appears as a price jump, which distorts any return that spans it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.domain.bars import ticker_window
from marketlake.operators.days import build_calendar, collect_distinct_days
from marketlake.sources.scratch import materialize

# Common ratios of new shares to old shares. Reverse splits use the inverse ratios.
_N_FOR_ONE_RATIOS = (2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100)
COMMON_SPLIT_RATIOS = [(3, 2), (5, 2), *((new, 1) for new in _N_FOR_ONE_RATIOS)]

# Maximum relative deviation from the exact split ratio, to allow for normal overnight moves.
TOLERANCE = 0.03


def find_splits(daily_bars: DataFrame) -> DataFrame:
    """Find bars where the ratio of the previous close to the open is near a common split ratio.

    Only consecutive trading days are compared, since prices can move arbitrarily across a gap.
    A trading day is one on which any ticker has a bar.
    """
    bars = materialize(daily_bars)
    calendar = build_calendar(
        bars.sparkSession, collect_distinct_days(bars, "trade_date"), "trade_date"
    )
    price_ratio = F.try_divide("previous_close", "open_price")
    ratio_matches = [
        F.when(
            F.abs(price_ratio * old / new - 1) <= TOLERANCE,
            F.lit([new, old]).cast("array<bigint>"),
        )
        for ratio in COMMON_SPLIT_RATIOS
        for new, old in (ratio, ratio[::-1])
    ]
    return (
        bars.withColumn("previous_close", F.lag("close_price").over(ticker_window()))
        .withColumn("previous_day", F.lag("trade_date").over(ticker_window()))
        .join(F.broadcast(calendar), ["trade_date", "previous_day"], "left_semi")
        .withColumn("shares", F.coalesce(*ratio_matches))
        .dropna(subset="shares")
        .select(
            "ticker",
            "trade_date",
            "previous_close",
            "open_price",
            F.col("shares")[0].alias("new_shares"),
            F.col("shares")[1].alias("old_shares"),
        )
    )
