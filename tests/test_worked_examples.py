"""Check queries against hand-calculated results on small datasets covering boundary cases."""

from datetime import date
from statistics import correlation, stdev

import pytest

from marketlake import schemas
from marketlake.catalog import QUERIES
from tests.builders import (
    at,
    bar,
    candle,
    compact,
    company,
    day,
    news_item,
    mention,
    to_epoch_ms,
    tag,
    company_version,
    write_dataset,
)
from tests.compare import assert_same_rows, collect_rows

MARCH = date(2025, 3, 1)
URL = "https://news.example/"


def make_candles(company_id: int, day_offsets, closes, volumes) -> list[dict]:
    return [
        candle(
            100 * company_id + offset,
            company_id,
            offset,
            close_price=float(close),
            volume=volume,
        )
        for offset, close, volume in zip(day_offsets, closes, volumes)
    ]


def make_news_item(seq: int, published_at, score: float, topics, *mentions) -> dict:
    fields = {"topics": topics, "ticker_sentiment": list(mentions)}
    return news_item(
        seq,
        time_published=compact(published_at),
        overall_sentiment_score=score,
        **fields,
    )


# AAA returns +25%, -20% and, after a gap, +50%. BBB ties with it once and has no volume or sector.
SHORT_HISTORY_TABLES = {
    schemas.DIM_COMPANIES: [
        company_version(1, "AAA", loaded_at=None, industry_sector="Energy"),
        company_version(2, "AAA"),
        company_version(5, "AAA", loaded_at=at(-1)),
        company_version(3, "BBB", industry_sector=None),
        company_version(4, "ONE"),
    ],
    schemas.FACT_CANDLES: [
        candle(1, 1, 1, close_price=1.0),
        *make_candles(2, [0, 1, 2, 7], [100, 125, 100, 150], [10, 20, 10, 30]),
        *make_candles(3, [0, 1, 3], [8, 10, 10], [0, 0, 0]),
        *make_candles(4, [0], [5], [100]),
        candle(999, 2, 1, close_price=0.0, batch_date=None),
    ],
    schemas.NEWS_FEED: [
        make_news_item(
            1,
            at(0, 21),
            0.5,
            [tag("Oil", "0.25"), tag("Oil")],
            mention("AAA", "0.5", "0.5"),
        ),
        make_news_item(
            5, at(0, 21), 0.0, [tag("Oil", "0.25")], mention("BBB", "-0.5", "0")
        ),
        *[
            make_news_item(
                2,
                at(1),
                -0.5,
                [tag("Oil"), tag("Gas", "0")],
                mention("AAA", "-1", "0.25"),
            )
        ]
        * 2,
        make_news_item(
            3,
            at(6, 23),
            0.25,
            [tag("Oil"), None, tag("Gas", "?")],
            mention("AAA", "1", "0.25"),
        ),
        make_news_item(
            4, at(7), 0.25, [], mention("AAA", "0.25", "0.5"), mention("ZZZ")
        ),
        news_item(6, time_published="20250230T000000", url=f"{URL}1"),
    ],
    schemas.BAR_FEED: [
        bar(1, "AAA", volume=1.5),
        *[bar(2, "AAA", volume=2.5, close_price=8.0, is_otc=True)] * 2,
        bar(3, "AAA", 1, close_price=12.0),
        bar(4, "ZZZ", close_price=0.0, batch_date=day(2)),
    ],
    schemas.COMPANY_FEED: [
        company(1, "AAA"),
        company(2, "ZZZ"),
        company(3, "AAA", batch_date=day(30), category=" ", sic="2000"),
        company(4, "AAA", batch_date=day(30)),
    ],
}

# STEP spikes in price and volume on its 21st bar, then its price drops sharply.
# EARLY's volume spikes on its 20th bar, and FLAT's volume has zero variance before its spike.
LONG_HISTORY_TABLES = {
    schemas.DIM_COMPANIES: [
        company_version(1, "STEP"),
        company_version(2, "EARLY"),
        company_version(3, "FLAT"),
    ],
    schemas.FACT_CANDLES: [
        *make_candles(
            1,
            range(24),
            [10] * 20 + [30, 1, 1, 1],
            [90, 110] * 10 + [200, 100, 100, 100],
        ),
        *make_candles(2, range(20), [10] * 20, [90, 110] * 9 + [100, 999]),
        *make_candles(3, range(21), [10] * 21, [100] * 20 + [999]),
    ],
}

# Query name -> (input tables, result filter, expected rows).
EXAMPLES = {
    "period_ohlc": (
        SHORT_HISTORY_TABLES,
        "period_kind = 'week' AND ticker != 'ONE'",
        [
            ("AAA", "week", day(0), 10.0, 9.0, 100.0, 12.0, 8.0, 40, 30, 3),
            ("AAA", "week", day(7), 10.0, 9.0, 150.0, 12.0, 8.0, 30, 10, 1),
            ("BBB", "week", day(0), None, 9.0, 10.0, 12.0, 8.0, 0, 30, 3),
        ],
    ),
    "price_trend": (
        LONG_HISTORY_TABLES,
        "ticker = 'STEP' AND day(trade_date) IN (3, 6, 7, 21, 22, 23)",
        [
            ("STEP", day(0), 10.0, None, None, None),
            ("STEP", day(3), 10.0, 0.0, None, None),
            ("STEP", day(4), 10.0, 0.0, 10.0, None),
            ("STEP", day(18), 10.0, 0.0, 10.0, None),
            ("STEP", day(19), 10.0, 0.0, 10.0, 10.0),
            ("STEP", day(20), 30.0, 2.0, 14.0, 11.0),
        ],
    ),
    "trend_crossovers": (
        LONG_HISTORY_TABLES,
        "true",
        [("STEP", day(23), "down", 43 / 5, 193 / 20)],
    ),
    "volume_outliers": (
        LONG_HISTORY_TABLES,
        "true",
        [("STEP", day(20), 200, 100.0, (2000 / 19) ** 0.5, 95**0.5)],
    ),
    "exponential_trend": (
        SHORT_HISTORY_TABLES,
        "ticker = 'BBB'",
        [
            ("BBB", day(0), 8.0, 8.0, None),
            ("BBB", day(1), 26 / 3, 172 / 21, 100.0),
            ("BBB", day(3), 82 / 9, 3688 / 441, 100.0),
        ],
    ),
    "ticker_risk_summary": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            ("AAA", 4, 0.5, stdev([0.25, -0.2, 0.5]), 0.2, 1),
            ("BBB", 3, 0.25, stdev([0.25, 0.0]), 0.0, 1),
            ("ONE", 1, 0.0, None, 0.0, 0),
        ],
    ),
    "top_movers_daily": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            (day(1), "gainer", 1, "AAA", 0.25, 125.0, 20),
            (day(1), "gainer", 2, "BBB", 0.25, 10.0, 0),
            (day(2), "loser", 1, "AAA", -0.2, 100.0, 10),
            (day(7), "gainer", 1, "AAA", 0.5, 150.0, 30),
        ],
    ),
    "trend_forecast": (
        SHORT_HISTORY_TABLES,
        "true",
        [("AAA", 4, 12.5, 87.5, 150.0, 5 / 11), ("BBB", 3, 1.0, 22 / 3, 34 / 3, 0.75)],
    ),
    "volume_price_correlation": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            ("AAA", 4, 1.0, correlation([20, 10, 30], [0.25, 0.2, 0.5])),
            ("BBB", 3, None, None),
            ("ONE", 1, None, None),
        ],
    ),
    "sector_performance": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            ("week", day(0), None, 2, 0.125, 0.5, 1),
            ("week", day(0), "Tech", 2, 0.025, 0.5, 2),
            ("week", day(7), "Tech", 1, 0.5, 1.0, 1),
            ("month", MARCH, "Tech", 3, 0.55 / 3, 2 / 3, 1),
            ("month", MARCH, None, 2, 0.125, 0.5, 2),
        ],
    ),
    "promising_industries": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            (date(2025, 1, 1), "Software", "Tech", 1, 0.5, 0.375, True),
            (date(2025, 1, 1), "Software", None, 1, 0.25, 0.375, False),
        ],
    ),
    "trading_rollup": (
        SHORT_HISTORY_TABLES,
        "depth IN (0, 3)",
        [
            (0, None, None, None, 10, 3, 370, 3700.0),
            (3, MARCH, "NYSE", "Tech", 7, 2, 370, 3700.0),
            (3, MARCH, "NYSE", None, 3, 1, 0, 0.0),
        ],
    ),
    "company_version_history": (
        SHORT_HISTORY_TABLES,
        "ticker = 'AAA'",
        [
            ("AAA", 1, 1, "AAA Inc", False, "NYSE", "Energy", None, at(-30), False, 1),
            ("AAA", 2, 2, "AAA Inc", False, "NYSE", "Tech", at(-30), None, True, 2),
        ],
    ),
    "topic_sentiment_daily": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            ("Oil", day(0), 3, 2, 0.375),
            ("Oil", day(1), 1, 1, -0.5),
            ("Gas", day(1), 1, 1, None),
            ("Oil", day(6), 1, 1, 0.25),
        ],
    ),
    "company_sentiment_daily": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            ("AAA", day(0), 1, 0.5, 1, 0.5),
            ("AAA", day(1), 1, -1.0, 2, 0.0),
            ("AAA", day(6), 1, 1.0, 3, 0.25),
            ("AAA", day(7), 1, 0.25, 3, 0.125),
            ("BBB", day(0), 1, None, 1, None),
        ],
    ),
    "topic_price_effect": (
        SHORT_HISTORY_TABLES,
        "true",
        [("Oil", 4, 0.2), ("Gas", 1, -0.2)],
    ),
    "sentiment_return_correlation": (
        SHORT_HISTORY_TABLES,
        "true",
        [("Wire", 4, correlation([0.5, -0.5, -1, 1], [0.25, 0.25, -0.2, 0.5]))],
    ),
    "news_before_price_jumps": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            ("AAA", day(1), 0.25, 2, f"{URL}1"),
            ("BBB", day(1), 0.25, 1, f"{URL}5"),
            ("AAA", day(2), -0.2, 2, f"{URL}1"),
            ("AAA", day(7), 0.5, 2, f"{URL}4"),
        ],
    ),
    "missing_bar_gaps": (
        SHORT_HISTORY_TABLES,
        "true",
        [("AAA", day(3), day(3), 1), ("BBB", day(2), day(2), 1)],
    ),
    "late_arrivals": (
        SHORT_HISTORY_TABLES,
        "table_name != 'news_feed' OR delay_days IS NULL",
        [
            ("bar_feed", 0, 3, 0.75),
            ("bar_feed", 2, 1, 0.25),
            ("fact_candles", 0, 9, 0.9),
            ("fact_candles", None, 1, 0.1),
            ("news_feed", None, 1, 1 / 6),
        ],
    ),
    "unknown_tickers": (
        SHORT_HISTORY_TABLES,
        "true",
        [("ZZZ", 1, 1, day(0), day(2), True)],
    ),
    "check_bar_feed": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            (2, "repeated_bar"),
            (4, "unknown_ticker"),
            (4, "bad_price"),
            (4, "bad_range"),
        ],
    ),
    "check_news_feed": (
        SHORT_HISTORY_TABLES,
        "true",
        [(3, "bad_topic", 2), (6, "bad_time", 1), (6, "repeated_url", 1)],
    ),
    "company_snapshot_changes": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            (day(30), "AAA", False, "changed", ["category", "sic"]),
            (day(30), "ZZZ", False, "removed", []),
        ],
    ),
    "stream_candle_load": (
        SHORT_HISTORY_TABLES,
        "seq != 3",
        [
            (
                1,
                5,
                day(0),
                2,
                10.0,
                9.0,
                11.0,
                12.0,
                8.0,
                to_epoch_ms(at(0, 21)),
                10,
                False,
            ),
            (
                2,
                5,
                day(0),
                2,
                10.0,
                9.0,
                8.0,
                12.0,
                8.0,
                to_epoch_ms(at(0, 21)),
                10,
                True,
            ),
        ],
    ),
    "stream_news_load": (
        SHORT_HISTORY_TABLES,
        "seq NOT IN (1, 5)",
        [
            (2, day(0), f"{URL}2", at(1), 2, 1),
            (3, day(0), f"{URL}3", at(6, 23), 1, 1),
            (4, day(0), f"{URL}4", at(7), 0, 1),
        ],
    ),
    "stream_daily_activity": (
        SHORT_HISTORY_TABLES,
        "true",
        [(day(0), 2, 102.5, 20, 1), (day(1), 1, 100.0, 10, 0)],
    ),
    "stream_latest_quote": (
        SHORT_HISTORY_TABLES,
        "true",
        [("AAA", day(1), 12.0, day(0), 8.0, 0.5)],
    ),
    "stream_topic_sentiment": (
        SHORT_HISTORY_TABLES,
        "topic_name = 'Oil' AND day(span_start) <= 4",
        [
            ("Oil", at(0), 3, 0.375),
            *(("Oil", at(0, hour), 4, 0.125 / 1.5) for hour in (6, 12, 18)),
            ("Oil", at(1), 1, -0.5),
        ],
    ),
    "stream_news_bursts": (
        SHORT_HISTORY_TABLES,
        "ticker = 'AAA'",
        [
            ("AAA", at(0, 21), at(0, 21), 1, 0.5),
            ("AAA", at(1), at(1), 1, -1.0),
            ("AAA", at(6, 23), at(7), 2, 0.625),
        ],
    ),
    "stream_bars_with_news": (
        SHORT_HISTORY_TABLES,
        "true",
        [
            ("AAA", to_epoch_ms(at(0, 21)), 8.0, 1, 0.5),
            ("AAA", to_epoch_ms(at(1, 21)), 12.0, 1, -1.0),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_worked_example(spark, tmp_path, name):
    tables, condition, expected = EXAMPLES[name]
    result_df = QUERIES[name](spark, write_dataset(tmp_path, tables))
    assert_same_rows(collect_rows(result_df.filter(condition)), expected)


@pytest.mark.parametrize("name", ["stream_daily_activity", "stream_bars_with_news"])
def test_streams_preserve_dates_in_gregorian_cutover_gap(spark, tmp_path, name):
    offsets = [(date(1582, 10, 10) - day(0)).days, *range(15)]
    tables = SHORT_HISTORY_TABLES | {
        schemas.BAR_FEED: [
            bar(seq, "AAA", offset) for seq, offset in enumerate(offsets)
        ]
    }
    assert QUERIES[name](spark, write_dataset(tmp_path, tables)).count() == 16
