import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.domain.market_data import open_market_data
from marketlake.operators.keys import with_new_ids
from marketlake.plans import candles, daily, master_data, news, provision
from marketlake.schemas import BAR_FEED, DIM_COMPANIES, FACT_CANDLES, NEWS_FEED
from marketlake.sources.warehouse import Warehouse
from tests.builders import (
    at,
    bar,
    candle,
    company,
    day,
    frame,
    news_item,
    market,
    mention,
    tag,
    company_version,
)
from tests.compare import assert_same_rows, collect_rows

COMPANY_VERSIONS = [
    company_version(1, "AAA"),
    company_version(2, "AAA", loaded_at=at(-60)),
    company_version(3, "BBB"),
]
BARS = [
    bar(1, "AAA"),
    bar(1, "AAA"),
    bar(2, "ZZZ"),
    bar(3, "BBB", vwap=None),
    bar(4, "BBB", on=30),
    bar(5, "BBB", on=30, volume=1e19),
]
NEWS = [
    news_item(
        1,
        topics=[tag("Oil"), tag("Gas", "n/a")],
        ticker_sentiment=[None, mention("AAA")],
    ),
    news_item(2, title=None, topics=[tag("Coal")]),
    news_item(
        3,
        on=30,
        title="Story 1",
        topics=[tag("Gas")],
        ticker_sentiment=[mention("ZZZ")],
    ),
    news_item(4, on=30, ticker_sentiment=[mention("BBB")] * 2),
]


def seed_warehouse(spark, root) -> Warehouse:
    warehouse = Warehouse(spark, str(root))
    warehouse.table(DIM_COMPANIES).append(frame(DIM_COMPANIES, COMPANY_VERSIONS))
    warehouse.table(FACT_CANDLES).append(frame(FACT_CANDLES, [candle(70, 1, volume=7)]))
    return warehouse


def load(warehouse, **date_range) -> list[str]:
    return daily.run_daily_loads(
        warehouse, frame(BAR_FEED, BARS), frame(NEWS_FEED, NEWS), **date_range
    )


def snapshot_warehouse(warehouse) -> dict:
    specs = (*schemas.WAREHOUSE_TABLES, *schemas.REJECT_TABLES)
    return {
        spec.name: sorted(collect_rows(warehouse.read(spec)), key=repr)
        for spec in specs
    }


@pytest.fixture(scope="module")
def clean_run(spark, tmp_path_factory) -> Warehouse:
    warehouse = seed_warehouse(spark, tmp_path_factory.mktemp("clean"))
    load(warehouse)
    return warehouse


def test_load_summary_accounts_for_every_record(clean_run):
    assert sorted(collect_rows(daily.summarize_loads(clean_run))) == [
        (day(0), 1, 1, 1, 1, 2, 1),
        (day(30), 1, 2, 1, 2, 1, 0),
    ]


def test_candles_get_ids_above_existing_max_and_last_appended_company_version(
    clean_run,
):
    keys = clean_run.read(FACT_CANDLES).select("candle_id", "company_id", "time_id")
    assert sorted(collect_rows(keys)) == [
        (70, 1, None),
        (71, 2, 20250303),
        (72, 3, 20250402),
    ]


def test_news_facts_reference_source_article_and_current_company_version(
    spark, clean_run
):
    data = open_market_data(spark, clean_run.root)
    url_suffix = F.substring_index("url", "/", -1)
    assert sorted(collect_rows(data.tags().select(url_suffix, "topic_name"))) == [
        ("1", "Oil"),
        ("3", "Gas"),
    ]
    mentions = data.mentions().select(url_suffix, "entry_no", "company_id")
    assert sorted(collect_rows(mentions)) == [("1", 1, 1), ("4", 0, 3), ("4", 1, 3)]


def test_rejected_records_include_reject_reason(clean_run):
    reasons = [
        sorted(collect_rows(clean_run.read(spec).select("seq", "reject_reason")))
        for spec in schemas.REJECT_TABLES
    ]
    assert reasons == [
        [(2, "unknown_ticker"), (3, "incomplete"), (5, "volume_out_of_range")],
        [(2, "incomplete")],
        [(1, "bad_relevance")],
        [(1, "no_ticker"), (3, "unknown_ticker")],
    ]


def test_retrying_interrupted_loads_matches_clean_run(
    spark, tmp_path, clean_run, stop_in
):
    warehouse = seed_warehouse(spark, tmp_path)
    for tables in (
        ["dim_time"],
        ["fact_candles", "rejected_bars", "dim_topics", "dim_news"],
        ["fact_news_topics", "fact_news_companies", "rejected_mentions"],
    ):
        for name in tables:
            stop_in(name)
        with pytest.raises(InterruptedError):
            load(warehouse)
    load(warehouse)
    assert load(warehouse, first_day=day(1), last_day=day(30)) == [str(day(30))]
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(clean_run)


def test_rejected_bar_loads_after_company_is_added(spark, tmp_path):
    warehouse = seed_warehouse(spark, tmp_path)
    bars = frame(BAR_FEED, [bar(2, "ZZZ")])
    assert candles.load_bars(warehouse, bars).rejected == {"unknown_ticker": 1}
    warehouse.table(DIM_COMPANIES).append(
        frame(DIM_COMPANIES, [company_version(4, "ZZZ")])
    )
    assert candles.load_bars(warehouse, bars).n_kept == 1
    assert collect_rows(
        daily.summarize_loads(warehouse).select("n_candles", "n_bars_dropped")
    ) == [(1, 0)]


def test_load_succeeds_when_every_write_task_is_retried(
    spark, tmp_path, at_scale, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def assign_ids_and_inject_failure(*args):
        df = with_new_ids(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    warehouse = seed_warehouse(spark, tmp_path)
    monkeypatch.setattr(
        "marketlake.sources.tables.with_new_ids", assign_ids_and_inject_failure
    )
    candles.load_bars(
        warehouse, frame(BAR_FEED, [bar(seq, "AAA") for seq in range(200)])
    )
    loaded_df = (
        warehouse.read(FACT_CANDLES).filter("candle_id > 70").select("candle_id", "seq")
    )
    ids, seqs = zip(*sorted(collect_rows(loaded_df)))
    assert seqs == tuple(range(200))
    assert len(set(ids)) == 200


def test_empty_batches_load_nothing(warehouse):
    assert candles.load_bars(warehouse, frame(BAR_FEED, [])).n_total == 0
    assert [r.n_total for r in news.load_news(warehouse, frame(NEWS_FEED, []))] == [
        0,
        0,
        0,
    ]
    assert not any(snapshot_warehouse(warehouse).values())


def test_merge_corrections_is_incremental_and_idempotent(spark, tmp_path, stop_in):
    warehouse = seed_warehouse(spark, tmp_path)
    initial_feed = [
        bar(1, "AAA", volume=1.0),
        bar(2, "BBB", volume=2.0),
        bar(3, "BBB", on=1, volume=3.0),
    ]
    updated_feed = [*initial_feed, bar(4, "BBB", volume=4.0)]

    def collect_merged_rows():
        df = warehouse.upsert_table(candles.DAILY_CANDLES).read()
        return sorted(
            collect_rows(df.select("ticker", "volume", "outcome", "n_superseded"))
        )

    stop_in("daily_candles")
    with pytest.raises(InterruptedError):
        candles.merge_corrections(warehouse, frame(BAR_FEED, initial_feed))
    assert collect_merged_rows() == [("AAA", 1, "replaced", 1)]
    for feed in (initial_feed, updated_feed, updated_feed):
        candles.merge_corrections(warehouse, frame(BAR_FEED, feed))
    assert collect_merged_rows() == [
        ("AAA", 1, "replaced", 1),
        ("BBB", 3, "inserted", 0),
        ("BBB", 4, "replaced", 1),
    ]


def test_merge_includes_newly_loaded_candles_and_reset_clears_merged_table(
    spark, tmp_path
):
    warehouse = seed_warehouse(spark, tmp_path)

    def merge_and_collect(*bars):
        candles.merge_corrections(warehouse, frame(BAR_FEED, bars))
        df = warehouse.upsert_table(candles.DAILY_CANDLES).read()
        return sorted(
            collect_rows(df.select("trade_date", "volume", "outcome", "n_superseded"))
        )

    early_correction = bar(50, "AAA", on=1, volume=1.0)
    assert merge_and_collect(early_correction) == [
        (day(0), 7, "kept", 0),
        (day(1), 1, "inserted", 0),
    ]
    candles.load_bars(
        warehouse,
        frame(
            BAR_FEED, [bar(day_offset, "AAA", day_offset) for day_offset in range(4)]
        ),
    )
    assert merge_and_collect(early_correction, bar(51, "AAA", on=2, volume=2.0)) == [
        (day(0), 100, "kept", 1),
        (day(1), 1, "replaced", 1),
        (day(2), 2, "replaced", 1),
        (day(3), 100, "kept", 0),
    ]
    provision.reset_tables(warehouse)
    assert merge_and_collect() == []
    seed_warehouse(spark, tmp_path)
    assert merge_and_collect() == [(day(0), 7, "kept", 0)]


def test_replay_resolves_same_company_versions_as_daily_loads(
    spark, tmp_path, clean_run
):
    replayed = seed_warehouse(spark, tmp_path)
    feeds = map(frame, schemas.MASTER_FEEDS + schemas.DAILY_FEEDS, ([], [], BARS, NEWS))
    daily.replay_history(replayed, *feeds, run_date=day(40))
    assert snapshot_warehouse(replayed) == snapshot_warehouse(clean_run)


def test_replay_matches_incremental_daily_loads(spark, tmp_path):
    next_day = {"batch_date": day(1)}
    markets = [
        market(1, "Northland", "NYSE"),
        market(2, "Southland", "NASDAQ", local_open="9am"),
        market(3, "Southland", "SLX", **next_day),
        market(4, "Northland", "NASDAQ", **next_day),
    ]
    companies = [
        company(1, "AAA"),
        company(2, "BBB", exchange_name="NASDAQ", company_name="Too early"),
        company(3, "CCC", sic="2000", sic_industry=None),
        company(
            4,
            "BBB",
            exchange_name="NASDAQ",
            sic="2000",
            sic_industry="Power",
            **next_day
        ),
        company(5, "AAA", is_delisted=True, **next_day),
    ]
    tickers = ["AAA", "BBB", "CCC"]
    bars = [
        bar(10 * day_offset + i, ticker, day_offset)
        for day_offset in (0, 1)
        for i, ticker in enumerate(tickers)
    ]
    news_items = [
        news_item(day_offset, day_offset, ticker_sentiment=list(map(mention, tickers)))
        for day_offset in (0, 1)
    ]
    specs = (schemas.MARKET_FEED, schemas.COMPANY_FEED, BAR_FEED, NEWS_FEED)
    feeds = list(map(frame, specs, (markets, companies, bars, news_items)))

    replayed, incremental = (
        Warehouse(spark, str(tmp_path / name)) for name in ("all", "steps")
    )
    daily.replay_history(replayed, *feeds, run_date=day(9))
    for batch_date in (day(0), day(1)):
        batches = [feed.filter(F.col("batch_date") == batch_date) for feed in feeds]
        master_data.refresh_master_data(incremental, *batches[:2], batch_date)
        daily.run_daily_loads(incremental, *batches[2:])

    for spec in schemas.ALL_TABLES.values():
        assert_same_rows(
            collect_rows(replayed.read(spec)), collect_rows(incremental.read(spec))
        )
    loaded_df = replayed.read(FACT_CANDLES).select("seq", "company_id")
    assert sorted(collect_rows(loaded_df)) == [(0, 1), (10, 3), (11, 2)]
