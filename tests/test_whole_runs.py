"""Compare multi-job and iterative queries against simpler reference implementations."""

from collections import Counter

import numpy as np
import pytest

from marketlake import schemas
from marketlake.analytics.queries import co_mentioned_companies, company_news_rank
from marketlake.plain_sql import load_sql
from marketlake.plans import queries
from marketlake.sources import payloads
from tests import awkward
from tests.builders import (
    at,
    bar,
    company,
    day,
    news_item,
    landed_file,
    mention,
    company_version,
    write_dataset,
)
from tests.compare import assert_matches_sql, connect, collect_rows


def test_master_file_load_matches_equivalent_feed_load(spark, tmp_path):
    def make_landed_file(file_id, payload, rows):
        field_names = {column: name for column, (name, _) in payload.fields.items()}
        records = [
            {name: row.get(column) for column, name in field_names.items()}
            for row in rows
        ]
        return landed_file(file_id, payload.feed, records)

    files = [
        make_landed_file(1, payloads.COMPANIES, [company(1, "OVERTAKEN")]),
        make_landed_file(2, payloads.COMPANIES, awkward.COMPANIES),
        make_landed_file(3, payloads.MARKETS, awkward.MARKETS),
    ]
    data_dir = write_dataset(tmp_path, {**awkward.TABLES, schemas.LANDED_FILES: files})
    result_df = queries.master_files_to_warehouse(spark, data_dir)
    assert_matches_sql(result_df, queries.refresh_master_data, data_dir)


def test_replay_skips_facts_dated_before_company_is_known(spark, tmp_path):
    first_known_day = {"OLD": 0, "LATE": 1, "FED": 2, "NEVER": 9}
    facts = [(offset, ticker) for offset in range(4) for ticker in first_known_day]
    tables = {
        **awkward.TABLES,
        schemas.FACT_CANDLES: [],
        schemas.DIM_COMPANIES: [
            company_version(1, "OLD", loaded_at=None),
            company_version(2, "LATE", loaded_at=at(1, 23, 59, 59)),
        ],
        schemas.COMPANY_FEED: [company(1, "FED", batch_date=day(2))],
        schemas.BAR_FEED: [
            bar(seq, ticker, offset) for seq, (offset, ticker) in enumerate(facts)
        ]
        * 2,
        schemas.NEWS_FEED: [
            news_item(seq, offset, ticker_sentiment=[mention(ticker)])
            for seq, (offset, ticker) in enumerate(facts)
        ],
    }
    counts = collect_rows(
        queries.replay_full_history(spark, write_dataset(tmp_path, tables))
    )

    expected = Counter(
        day(offset) for offset, ticker in facts if offset >= first_known_day[ticker]
    )
    for table in ("fact_candles", "fact_news_companies"):
        assert {
            batch_date: n_rows for name, batch_date, n_rows in counts if name == table
        } == expected


def test_news_rank_matches_closed_form_pagerank_of_co_mentions(spark, awkward_dir):
    pairs = connect(awkward_dir).execute(load_sql(co_mentioned_companies)).fetchall()
    tickers, degrees, scores = zip(
        *sorted(collect_rows(company_news_rank(spark, awkward_dir)))
    )
    weights = np.zeros((len(tickers), len(tickers)))
    for a, b, n_articles, _ in pairs:
        weights[tickers.index(a), tickers.index(b)] = n_articles
    weights += weights.T

    system = np.eye(len(tickers)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(system, np.full(len(tickers), 0.15 / len(tickers)))
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert scores == pytest.approx(expected, rel=1e-3)
