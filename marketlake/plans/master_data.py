"""Load the five master tables from the market and company feeds.

Loads are insert-only: existing rows are kept, and feed rows are deduplicated by earliest arrival.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.domain import listings
from marketlake.domain.feeds import blanks_to_null
from marketlake.functions.dates import timestamp_ntz_literal
from marketlake.functions.text import exchange_names
from marketlake.operators.dedupe import first_per_key, last_per_key
from marketlake.operators.joins import flag_matches, lookup_join, null_safe_anti_join
from marketlake.operators.matching import greedy_match
from marketlake.operators.rules import REASON, filter_valid_rows, rejected, apply_rules
from marketlake.plans import company_dimension
from marketlake.plans.load_report import LoadReport, build_load_report
from marketlake.schemas import (
    COMPANIES,
    EXCHANGES,
    INDUSTRIES,
    LISTING_KEY,
    REGIONS,
    SIC_INDUSTRIES,
    TableSpec,
)
from marketlake.sources.scratch import held
from marketlake.sources.warehouse import Warehouse

UPDATABLE_COLUMNS = ("company_name", "category", "company_location")

_ARRIVAL_ORDER = ("loaded_at", "seq")


def refresh_master_data(
    warehouse: Warehouse, markets: DataFrame, companies: DataFrame, run_date: date
) -> list[LoadReport]:
    """Run the monthly master data load and append new companies to the company dimension.

    The delta is read back from the companies table, so a rerun for the same date also propagates
    companies inserted by an interrupted run.
    """
    reports = MasterLoad(warehouse, run_date).load_all(markets, companies)
    company_dimension.extract_delta(warehouse, run_date)
    return [*reports, company_dimension.append_delta(warehouse, run_date)]


@dataclass(frozen=True)
class MasterLoad:
    """A single load of the master tables. New rows get midnight on `run_date` as `loaded_at`.

    A `backfill` is equivalent to one run per batch date in the feeds: each row uses its own batch
    date as `loaded_at` and matches only the lookup entries available as of that date.
    """

    warehouse: Warehouse
    run_date: date
    backfill: bool = False

    def load_all(self, markets: DataFrame, companies: DataFrame) -> list[LoadReport]:
        market_reports, industry_report, sic_report = run_concurrently(
            lambda: [self.load_regions(markets), self.load_exchanges(markets)],
            lambda: self.load_industries(companies),
            lambda: self.load_sic_industries(companies),
        )
        return [
            *market_reports,
            industry_report,
            sic_report,
            self.load_companies(companies),
        ]

    def load_regions(self, markets: DataFrame) -> LoadReport:
        df = self._stamped(blanks_to_null(markets), listings.REGION_FIELDS)
        return self._load(REGIONS, apply_rules(df, listings.region_rules()))

    def load_exchanges(self, markets: DataFrame) -> LoadReport:
        exchange_lists = self._stamped(
            blanks_to_null(markets), ["region_name", "primary_exchanges"]
        )
        exchange_name = F.explode_outer(exchange_names(F.col("primary_exchanges")))
        df = self._look_up(exchange_lists, REGIONS).withColumn(
            "exchange_name", exchange_name
        )
        validated = apply_rules(df.drop("primary_exchanges"), listings.exchange_rules())
        return self._load(EXCHANGES, validated)

    def load_industries(self, companies: DataFrame) -> LoadReport:
        """Load the industries of all companies, including out-of-scope companies."""
        df = self._stamped(
            listings.clean_companies(companies), listings.INDUSTRY_FIELDS
        )
        return self._load(INDUSTRIES, apply_rules(df, listings.industry_rules()))

    def load_sic_industries(self, companies: DataFrame) -> LoadReport:
        """Load SIC industries, inserting a row only if neither its code nor its names are in use."""
        spec = SIC_INDUSTRIES
        code_cols = [SIC_INDUSTRIES.id]
        table = self.warehouse.table(spec)
        match_cols = [*code_cols, *spec.key]
        df = self._stamped(
            listings.clean_companies(companies), [*listings.SIC_FIELDS, *code_cols]
        )
        validated = apply_rules(df, listings.sic_rules())

        staged = self._stage(spec, filter_valid_rows(validated))
        existing = table.read()
        candidates = null_safe_anti_join(
            null_safe_anti_join(staged, existing, code_cols), existing, spec.key
        )
        table.append(greedy_match(candidates, code_cols, spec.key, _ARRIVAL_ORDER))

        validated = flag_matches(
            validated, table.read(), match_cols, "seq", "is_stored"
        )
        conflict_reason = F.when(~F.col("is_stored"), "code_or_names_taken")
        validated = validated.withColumn(
            REASON, F.coalesce(REASON, conflict_reason)
        ).drop("is_stored")
        return self._account_for(spec, validated)

    def load_companies(self, companies: DataFrame) -> LoadReport:
        cleaned = listings.clean_companies(companies)
        df = self._stamped(cleaned, [*listings.LISTING_FIELDS, "sic_id"])
        df = self._look_up(df, EXCHANGES)
        df = self._look_up(df, INDUSTRIES)
        df = self._look_up(df, SIC_INDUSTRIES, by=["sic_id"])
        with held(apply_rules(df, listings.listing_rules())) as validated:
            return self._load(COMPANIES, validated)

    def _stamped(self, feed: DataFrame, columns: Sequence[str]) -> DataFrame:
        load_date = F.col("batch_date") if self.backfill else F.lit(self.run_date)
        return feed.select(
            *columns, "seq", load_date.cast("timestamp_ntz").alias("loaded_at")
        )

    def _look_up(
        self, df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
    ) -> DataFrame:
        """Resolve each row's foreign key from a lookup table, setting it to null if unmatched."""
        by = by or spec.key
        entry = F.struct(
            F.col(spec.id).alias("id"), F.to_date("loaded_at").alias("since")
        )
        lookup = self.warehouse.read(spec).select(*by, entry.alias("entry"))
        is_future_entry = F.lit(self.backfill) & (
            F.col("entry.since") > F.to_date("loaded_at")
        )
        return (
            lookup_join(df, lookup, by, spread_by="seq", how="left")
            .withColumn(
                spec.id, F.when(is_future_entry, None).otherwise(F.col("entry.id"))
            )
            .drop("entry")
        )

    def _load(self, spec: TableSpec, validated: DataFrame) -> LoadReport:
        def insert_valid_rows() -> None:
            deduplicated = first_per_key(
                self._stage(spec, filter_valid_rows(validated)),
                spec.key,
                _ARRIVAL_ORDER,
            )
            self.warehouse.table(spec).insert_missing(
                deduplicated, order=[*_ARRIVAL_ORDER, *spec.key]
            )

        _, report = run_concurrently(
            insert_valid_rows, lambda: self._account_for(spec, validated)
        )
        return report

    def _stage(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Deduplicate rows by earliest arrival, write them to staging and read them back."""
        data_cols = [
            name
            for name in spec.columns
            if name in df.columns and name not in _ARRIVAL_ORDER
        ]
        deduplicated = first_per_key(
            df.select(*data_cols, *_ARRIVAL_ORDER), data_cols, _ARRIVAL_ORDER
        )
        return self.warehouse.staged(spec).write(self.run_date, deduplicated)

    def _account_for(self, spec: TableSpec, validated: DataFrame) -> LoadReport:
        self.warehouse.rejected(spec).write(self.run_date, rejected(validated))
        return build_load_report(spec.name, validated)


def apply_updates(existing: DataFrame, feed: DataFrame, loaded_at: date) -> DataFrame:
    """Update each existing listing's descriptive columns from its latest complete feed row.

    Adds a `was_updated` column and sets `loaded_at` only on rows that changed.
    """
    complete_rows = (
        listings.clean_companies(feed)
        .select(*LISTING_KEY, *UPDATABLE_COLUMNS, "seq")
        .dropna()
    )
    updates = last_per_key(complete_rows, LISTING_KEY, ["seq"]).select(
        *LISTING_KEY, F.struct(*UPDATABLE_COLUMNS).alias("update")
    )
    update = F.col("update")
    was_updated = update.isNotNull() & ~update.eqNullSafe(F.struct(*UPDATABLE_COLUMNS))
    merged = existing.join(updates, list(LISTING_KEY), "left").withColumns(
        {
            **{
                name: F.coalesce(update[name], F.col(name))
                for name in UPDATABLE_COLUMNS
            },
            "loaded_at": F.when(
                was_updated, timestamp_ntz_literal(loaded_at)
            ).otherwise(F.col("loaded_at")),
            "was_updated": was_updated,
        }
    )
    return merged.drop("update")


def merge_company_updates(
    warehouse: Warehouse, feed: DataFrame, run_date: date
) -> None:
    """Update existing listings from the feed so that the `run_date` delta includes the changes."""
    table = warehouse.table(COMPANIES)
    table.replace(apply_updates(table.read(), feed, run_date))
