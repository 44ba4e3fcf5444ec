"""A small synthetic dataset covering edge cases and boundary values."""

from __future__ import annotations

import random

from marketlake import schemas
from tests.builders import (
    at,
    bar,
    candle,
    compact,
    company,
    day,
    news_item,
    json_bar,
    landed_file,
    listing,
    market,
    mention,
    to_epoch_ms,
    tag,
    company_version,
)

HOURS = {"local_open": "09:30", "local_close": "16:00"}

LOOKUPS = {
    schemas.REGIONS: [{"region_id": 1, "region_name": "Northland", **HOURS}],
    schemas.EXCHANGES: [
        {"exchange_id": 1, "region_id": 1, "exchange_name": "NYSE"},
        {"exchange_id": 2**40, "region_id": 99, "exchange_name": "Adrift"},
    ],
    schemas.INDUSTRIES: [
        {"industry_id": 1, "industry_name": "Software", "industry_sector": "Tech"},
    ],
    schemas.SIC_INDUSTRIES: [
        {"sic_id": 1000, "sic_industry": "Programs", "sic_sector": "Services"},
    ],
}

LISTINGS = [
    listing(1, "AAA"),
    listing(2, "AAA", is_delisted=True, loaded_at=at(-2, 23, 59, 59), sic_id=None),
    listing(3, "BBB", loaded_at=None, category=None),
    listing(4, "LOST", loaded_at=at(-2), exchange_id=77, industry_id=77, sic_id=77),
    listing(5, "DRIFT", loaded_at=at(-2), exchange_id=2**40),
    listing(6, "NEW", loaded_at=at(-2), industry_id=None),
    listing(7, "BARE", loaded_at=at(-2), currency=None),
]

VERSIONS = [
    company_version(1, "AAA", loaded_at=None),
    company_version(2, "AAA"),
    company_version(
        3, "AAA", loaded_at=at(-2, 5), is_delisted=True, company_location=None
    ),
    company_version(4, "AAA", loaded_at=at(-10), industry_sector="Energy"),
    company_version(
        5, "BBB", loaded_at=at(1, 9, 15), company_name="Shared", industry_sector=None
    ),
    company_version(
        6,
        "BBB",
        loaded_at=at(1, 9, 15),
        company_name="Shared",
        company_location="a; b; ",
    ),
    company_version(
        7, "aaa", company_name="Shared", company_location="Lakeside;Northland"
    ),
    company_version(
        8, "FLAT", company_name=None, industry_sector=None, industry_name=None
    ),
    company_version(9, "ONCE", sic_sector=None),
    company_version(10, "AAA", loaded_at=at(-5)),
    company_version(11, "", company_location=""),
]

MARKETS = [
    market(1, "Northland", "NYSE, NASDAQ, , Lake ,Board, "),
    market(2, "Southland", "SLX, NASDAQ", local_close="24:00"),
    market(3, "Southland", "SLX", local_open="00:00", local_close="23:59"),
    market(4, "Southland", "SLX", local_open="10:00"),
    market(5, "\u00a0\t", "GONE"),
    market(6, "x" * 51, "LONG"),
    market(7, "Northland", f"{'y' * 100}, {'z' * 101}", local_open=None),
    market(8, "Eastland", None, local_open="09:30\n"),
]

COMPANIES = [
    company(1, "AAA", company_name="Renamed"),
    company(2, "CCC", sic="01000", sic_sector=None),
    company(3, "CCC", company_name="Second under the ticker"),
    company(4, "DDD", exchange_name="NASDAQ", sic="2000", sic_industry="Power"),
    company(5, "EEE", sic="2001", sic_industry="Power"),
    company(6, "FFF", sic="2001", sic_industry="Wind", industry_name="Turbines"),
    company(7, "GGG", currency="EUR", industry_name="Banks"),
    company(8, "ELEVENCHARS"),
    company(9, "HHH", company_name="n" * 256),
    company(10, "III", company_location="\u2003"),
    company(11, "JJJ", sic="1000 "),
    company(12, None, sic="1234567890"),
    company(13, "BBB", is_delisted=None),
    company(14, "AAA", batch_date=day(31), category=" ", company_location="Elsewhere"),
    company(15, "BBB", batch_date=day(31)),
    company(16, None, batch_date=day(62)),
    company(17, "BBB", batch_date=day(93)),
]

BARS = [
    bar(1, "AAA", volume=2.5),
    bar(1, "AAA", volume=2.5),
    bar(2, "AAA", volume=3.5, is_otc=True),
    bar(3, "AAA", on=1, volume=2.0**63),
    bar(4, "BBB", on=1, volume=-0.5, close_price=0.0),
    bar(5, "BBB", on=2, epoch_ms=to_epoch_ms(at(-3, 23, 59, 59)), high_price=7.0),
    bar(6, "ZZZ", low_price=None, open_price=13.0),
    bar(7, None, n_trades=-1),
    bar(8, "", epoch_ms=-1),
    bar(9, "AAA ", epoch_ms=None),
    bar(10, "AAA", on=60, epoch_ms=to_epoch_ms(at(1, 9, 15))),
]

FILES = [
    landed_file(1, "bars", [json_bar("AAA"), None, 3]),
    landed_file(2, "bars", {"results": None}),
    landed_file(3, "bars", [json_bar("AAA")], on=1, file_name="late.json.tmp"),
    landed_file(4, "news", "[] []"),
    landed_file(5, "news", {"feed": {}}, on=1),
    landed_file(6, "markets", {"markets": []}),
    landed_file(7, "companies", {"results": [1]}),
    landed_file(8, "companies", "null", folder="companies/other"),
    landed_file(9, "companies", "", on=-1),
]


def _candles() -> list[dict]:
    rng = random.Random(1)
    rows = [(8, day_offset, {}) for day_offset in range(-30, 5)] + [
        (8, 5, {"volume": 9_000}),
        (9, 0, {}),
    ]
    for company_id in (2, 3, 5, 6, 7):
        for day_offset in rng.sample(range(-50, 10), 45):
            volume = rng.choice([0, -5, 2**33, *range(100, 140)])
            close = rng.choice([0.0, -1.0, *(n / 4 for n in range(36, 48))])
            rows.append(
                (company_id, day_offset, {"volume": volume, "close_price": close})
            )
    rows += [
        (404, 20, {"batch_date": None}),
        (7, 22, {"epoch_ms": to_epoch_ms(at(22)), "is_otc": True}),
    ]
    return [
        candle(i, company_id, day_offset, **overrides)
        for i, (company_id, day_offset, overrides) in enumerate(rows, 1)
    ]


def _news() -> list[dict]:
    valid_fields = {
        "topics": [tag("Oil"), tag("Oil")],
        "ticker_sentiment": [mention("AAA")] * 2,
    }
    edge_case_tags = [
        None,
        tag(None),
        tag("", "1e-1"),
        tag("oil", "NaN"),
        tag("Gas", "0,5"),
    ]
    edge_case_mentions = [
        None,
        mention("ZZZ"),
        mention("BBB", "n/a"),
        mention("BBB", label=None),
    ]
    invalid_timestamps = [
        "20250230T120000",
        "20250303T240000",
        "20250303T1200",
        "20250303T120060",
        "",
        None,
    ]
    rows = [
        news_item(1, **valid_fields),
        news_item(1, **valid_fields),
        news_item(
            2,
            on=1,
            title="Story 1",
            topics=edge_case_tags,
            ticker_sentiment=edge_case_mentions,
        ),
        news_item(
            3, on=1, url="https://news.example/2", ticker_sentiment=[mention("BBB")]
        ),
        news_item(4, title="", url="", topics=[tag("Zero", "0")], source_name=None),
        news_item(
            5, title="", url="", topics=None, ticker_sentiment=None, source_name=""
        ),
        news_item(6, time_published="20250309T023000", **valid_fields),
        news_item(
            7,
            time_published="20250303T120059",
            ticker_sentiment=[mention("BBB", relevance="0")],
        ),
        news_item(8, time_published="20250303T120100", overall_sentiment_score=None),
        *(
            news_item(seq, time_published=text, **valid_fields)
            for seq, text in enumerate(invalid_timestamps, 10)
        ),
    ]
    rng = random.Random(2)
    for seq in range(20, 80):
        tickers = rng.choices(
            ["AAA", "BBB", "aaa", "FLAT", "ONCE", ""], k=rng.randrange(4)
        )
        rows.append(
            news_item(
                seq,
                time_published=compact(at(rng.randrange(-6, 6), rng.randrange(24))),
                source_name=rng.choice(["Wire", "Post", None]),
                topics=[tag(name) for name in rng.choices(["Oil", "Gas", "Coal"], k=2)],
                ticker_sentiment=[
                    mention(t, str(rng.randrange(-8, 9) / 8)) for t in tickers
                ],
            )
        )
    return rows


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [
        {**dict(zip(columns.split(), row)), "batch_date": day(-row[0])} for row in rows
    ]


STORED_NEWS = {
    schemas.DIM_TOPICS: _rows(
        "topic_id topic_name", (1, "Oil"), (2, "Oil"), (3, None), (4, None)
    ),
    schemas.DIM_NEWS: _rows(
        "news_id title url published_at",
        *((news_id, "Story", "u", at(-9)) for news_id in (1, 2, 3)),
        *((news_id, "Story", None, at(-9)) for news_id in (4, 5)),
        *((news_id, "", "u", at(-9)) for news_id in (6, 7)),
    ),
    schemas.FACT_NEWS_TOPICS: _rows(
        "news_topic_id news_id topic_id",
        *[(1, 3, 2), (2, 1, 1), (6, 99, 1)] * 2,
        *[(3, 2, 4), (4, 2, 3), (5, 1, None), (7, 4, 1)],
    ),
    schemas.FACT_NEWS_COMPANIES: _rows(
        "news_company_id news_id company_id",
        *[(1, 2, 4), (2, 1, 1), (3, 1, 99), (4, None, 5), (5, 7, 5)],
    ),
}

TABLES = {
    **LOOKUPS,
    **STORED_NEWS,
    schemas.COMPANIES: LISTINGS,
    schemas.DIM_COMPANIES: VERSIONS,
    schemas.FACT_CANDLES: _candles(),
    schemas.MARKET_FEED: MARKETS,
    schemas.COMPANY_FEED: COMPANIES,
    schemas.BAR_FEED: BARS,
    schemas.NEWS_FEED: _news(),
    schemas.LANDED_FILES: FILES,
}
