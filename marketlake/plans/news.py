"""Load news into the article and topic dimensions and the two news fact tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.concurrency import run_concurrently
from marketlake.domain import news
from marketlake.domain.companies import VersionRule, current_version
from marketlake.domain.feeds import deduplicate_records
from marketlake.functions.dates import date_key
from marketlake.operators.joins import lookup_join, disable_broadcast
from marketlake.operators.rules import filter_valid_rows, rejected, apply_rules
from marketlake.plans.calendar import add_dates
from marketlake.plans.load_report import LoadReport, held_batch
from marketlake.schemas import LOAD_ORDER, SOURCE_RECORD_KEY, TableSpec
from marketlake.sources.warehouse import Warehouse


def load_news(
    warehouse: Warehouse, items: DataFrame, version_rule: VersionRule = current_version
) -> list[LoadReport]:
    """Load a batch of news spanning any number of days.

    Dimensions are loaded first to avoid orphaned facts. Each table inserts only missing rows,
    so a load interrupted at any point can be completed by rerunning it.
    """
    with news_batch(warehouse, items) as batch:
        _, article_report = run_concurrently(batch.load_topics, batch.load_articles)
        return [
            article_report,
            *run_concurrently(
                batch.load_tags, lambda: batch.load_mentions(version_rule)
            ),
        ]


@contextmanager
def news_batch(warehouse: Warehouse, items: DataFrame) -> Iterator[NewsBatch]:
    """Deduplicate, validate and materialize a batch once for all of its target tables."""
    validated = news.validate_items(
        deduplicate_records(schemas.NEWS_BATCH.conform(items))
    )
    with held_batch(schemas.DIM_NEWS.name, validated) as batch:
        yield NewsBatch(warehouse, *batch)


def add_topics(warehouse: Warehouse, items: DataFrame) -> None:
    """Insert new topic names, including those from invalid items or entries."""
    topic_names = (
        items.select(F.explode("topics.topic").alias("topic_name")).dropna().distinct()
    )
    warehouse.table(schemas.DIM_TOPICS).insert_missing(topic_names)


class NewsBatch:
    """The steps of a news load. Load articles before either fact table, and topics before tags."""

    def __init__(
        self,
        warehouse: Warehouse,
        validated: DataFrame,
        days: list[str],
        report: LoadReport,
    ):
        self._warehouse = warehouse
        self._screened = validated
        self._days = days
        self._report = report

    def load_topics(self) -> None:
        add_topics(self._warehouse, self._screened)

    def load_articles(self) -> LoadReport:
        def insert_articles() -> None:
            add_dates(self._warehouse, self._days)
            articles = news.to_articles(self._screened)
            with_time_id = articles.withColumn("time_id", date_key(F.col("batch_date")))
            self._insert(schemas.DIM_NEWS, with_time_id)

        rejects = rejected(self._screened)
        run_concurrently(
            insert_articles, lambda: self._insert(schemas.REJECTED_NEWS, rejects)
        )
        return self._report

    def load_tags(self) -> LoadReport:
        entries = news.explode_topics(self._stored_articles("topics"))
        # Imported history may contain multiple ids for the same topic name.
        topics = self._warehouse.read(schemas.DIM_TOPICS).groupBy("topic_name")
        topics = topics.agg(F.min("topic_id").alias("topic_id"))
        with_topic_id = lookup_join(
            entries, topics, ["topic_name"], spread_by="news_id", how="left"
        )
        validated = apply_rules(with_topic_id, news.topic_entry_rules(F.col("entry")))
        return self._load_entries(
            validated, schemas.FACT_NEWS_TOPICS, schemas.REJECTED_TAGS
        )

    def load_mentions(self, version_rule: VersionRule = current_version) -> LoadReport:
        entries = news.explode_tickers(self._stored_articles("ticker_sentiment"))
        with_company_id = version_rule(
            entries, self._warehouse.read(schemas.DIM_COMPANIES)
        )
        lookup_rules = {
            "unknown_ticker": F.col("ticker").isNotNull() & F.col("company_id").isNull()
        }
        validated = apply_rules(
            with_company_id, {**lookup_rules, **news.ticker_entry_rules(F.col("entry"))}
        )
        return self._load_entries(
            validated, schemas.FACT_NEWS_COMPANIES, schemas.REJECTED_MENTIONS
        )

    def _stored_articles(self, array_col: str) -> DataFrame:
        """Return each valid article's `array_col` and `news_id`, joined on the source record key."""
        source_key = F.struct(*SOURCE_RECORD_KEY).alias("origin")
        news_ids = self._warehouse.read(schemas.DIM_NEWS, self._days).select(
            source_key, "news_id"
        )
        valid_items = filter_valid_rows(self._screened).select(
            source_key, *SOURCE_RECORD_KEY, "batch_date", array_col
        )
        return valid_items.join(disable_broadcast(news_ids), "origin").drop("origin")

    def _load_entries(
        self, entries: DataFrame, fact_spec: TableSpec, reject_spec: TableSpec
    ) -> LoadReport:
        with held_batch(fact_spec.name, entries) as (validated, _, report):
            rejects = rejected(validated).withColumn("entry_json", F.to_json("entry"))
            run_concurrently(
                lambda: self._insert(
                    fact_spec, filter_valid_rows(validated), "entry_no"
                ),
                lambda: self._insert(reject_spec, rejects),
            )
            return report

    def _insert(self, spec: TableSpec, df: DataFrame, *extra_order_cols: str) -> None:
        self._warehouse.table(spec).insert_missing(
            df, self._days, [*LOAD_ORDER, *extra_order_cols]
        )
