"""Streaming versions of the daily loads, run on each file as it arrives.

They need no streaming state: the target tables record what has been loaded, and each micro-batch
scans only the days that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.candles import load_bars
from marketlake.plans.news import load_news
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import runner


def start_candle_load(
    warehouse: Warehouse, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of bars into the candle fact table and the calendar dimension."""
    return runner.start(
        warehouse,
        "candle_load",
        bars,
        lambda batch_df, _: load_bars(warehouse, batch_df),
        every,
    )


def start_news_load(
    warehouse: Warehouse, news: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of news into its three dimensions and two fact tables."""
    return runner.start(
        warehouse,
        "news_load",
        news,
        lambda batch_df, _: load_news(warehouse, batch_df),
        every,
    )
