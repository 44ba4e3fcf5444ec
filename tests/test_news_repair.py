import pytest

from marketlake import schemas
from marketlake.plans import news_repair, provision
from marketlake.schemas import DIM_NEWS, FACT_NEWS_COMPANIES, FACT_NEWS_TOPICS
from marketlake.sources.dataset import Dataset
from marketlake.sources.tables import Table
from tests.compare import collect_rows

RETAINED_ROWS = [
    ("dim_news", 1, 1, 2),
    ("dim_news", 4, 4, 0),
    ("dim_news", 5, 5, 0),
    ("dim_news", 6, 6, 1),
    ("fact_news_companies", 1, 1, 1),
    ("fact_news_companies", 5, 6, 0),
    ("fact_news_topics", 1, 1, 3),
    ("fact_news_topics", 3, 1, 1),
    ("fact_news_topics", 7, 4, 0),
]


@pytest.fixture
def warehouse(spark, awkward_dir):
    return provision.create_sandbox(Dataset(spark, awkward_dir), provision.FULL_HISTORY)


def test_repair_deduplicates_articles_remaps_facts_and_records_reject_reasons(
    warehouse,
):
    def get_reject_reasons(spec):
        removed_df = warehouse.read(news_repair.removed_rows_spec(spec))
        return sorted(
            collect_rows(removed_df.select(spec.id, "reject_reason", "n_rows"))
        )

    news_repair.repair_news(warehouse)
    assert (
        sorted(collect_rows(news_repair.get_surviving_rows(warehouse))) == RETAINED_ROWS
    )
    assert get_reject_reasons(DIM_NEWS) == [
        (news_id, "copy_of_article", 1) for news_id in (2, 3, 7)
    ]
    assert get_reject_reasons(FACT_NEWS_TOPICS) == [
        (1, "written_twice", 1),
        (2, "repeated_fact", 2),
        (4, "repeated_fact", 1),
        (5, "no_topic", 1),
        (6, "no_article", 2),
    ]
    assert get_reject_reasons(FACT_NEWS_COMPANIES) == [
        (2, "repeated_fact", 1),
        (3, "no_company", 1),
        (4, "no_article", 1),
    ]

    version_dirs = [warehouse.table(spec).folder for spec in schemas.NEWS_TABLES]
    news_repair.repair_news(warehouse)
    assert [
        warehouse.table(spec).folder for spec in schemas.NEWS_TABLES
    ] == version_dirs


def test_repair_recovers_from_interruption_before_each_table_write(
    warehouse, monkeypatch
):
    original_replace = Table.replace
    specs_to_fail = [DIM_NEWS, FACT_NEWS_TOPICS]

    def failing_replace(table, df):
        if table.spec in specs_to_fail:
            specs_to_fail.remove(table.spec)
            raise InterruptedError
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", failing_replace)
    while specs_to_fail:
        with pytest.raises(InterruptedError):
            news_repair.repair_news(warehouse)
    news_repair.repair_news(warehouse)
    assert (
        sorted(collect_rows(news_repair.get_surviving_rows(warehouse))) == RETAINED_ROWS
    )
