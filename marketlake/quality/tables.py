"""Integrity checks for stored tables, since plain files don't enforce unique or foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.domain.bars import with_trade_date
from marketlake.operators.dedupe import flag_duplicates
from marketlake.operators.joins import flag_matches, union_all
from marketlake.operators.rules import (
    any_exceeds_length,
    any_null,
    any_of,
    broken_rules,
)
from marketlake.schemas import (
    ALL_TABLES,
    COMPANIES,
    DIM_COMPANIES,
    EXCHANGES,
    FACT_CANDLES,
    LISTING_KEY,
    TableSpec,
)
from marketlake.sources.dataset import Dataset
from marketlake.sources.scratch import held, materialize
from marketlake.sources.warehouse import Warehouse

TableSource = Dataset | Warehouse


@dataclass(frozen=True)
class Check:
    """A named validation rule for a table and the rows that violate it."""

    rule_name: str
    spec: TableSpec
    violating: DataFrame


def build_consistency_checks(tables: TableSource) -> list[Check]:
    """Build checks for foreign keys, dimension coverage of listings, and daily candle grain."""
    listings = tables.read(COMPANIES)
    candles = tables.read(FACT_CANDLES)
    dim_keys = tables.read(DIM_COMPANIES).select(*LISTING_KEY).distinct()
    flagged_candles = flag_duplicates(
        with_trade_date(candles), ["company_id", "trade_date"], "candle_id", "is_repeat"
    )
    return [
        _build_foreign_key_check("exchange_region", tables, EXCHANGES, "region_id"),
        _build_foreign_key_check("listing_exchange", tables, COMPANIES, "exchange_id"),
        _build_foreign_key_check("listing_industry", tables, COMPANIES, "industry_id"),
        _build_foreign_key_check("listing_sic", tables, COMPANIES, "sic_id"),
        _build_foreign_key_check("candle_company", tables, FACT_CANDLES, "company_id"),
        Check(
            "listing_version",
            COMPANIES,
            listings.join(dim_keys, [*LISTING_KEY], "left_anti"),
        ),
        Check(
            "candle_date", FACT_CANDLES, candles.filter(F.col("batch_date").isNull())
        ),
        Check("candle_grain", FACT_CANDLES, flagged_candles.filter("is_repeat")),
    ]


def build_constraint_checks(
    tables: TableSource, specs: Iterable[TableSpec]
) -> Iterator[Check]:
    """Yield checks for all declared not-null, length, unique key and foreign key constraints."""
    for checks in run_concurrently(
        *(partial(_build_table_constraint_checks, tables, spec) for spec in specs)
    ):
        yield from checks


def run_checks(
    tables: TableSource, checks: Iterable[Check], output_dir: str
) -> DataFrame:
    """Write the IDs of all violating rows to a new directory and count them per table and rule."""
    checks = list(checks)
    violations = union_all(
        check.violating.select(
            F.lit(check.spec.name).alias("table_name"),
            F.lit(check.rule_name).alias("rule_name"),
            F.col(check.spec.primary_key[0]).alias("row_id"),
        )
        for check in checks
    )
    violations.write.parquet(output_dir)
    counts = (
        tables.spark.read.schema(violations.schema)
        .parquet(output_dir)
        .groupBy("table_name", "rule_name")
        .agg(F.count("*").alias("n_violations"))
    )

    def list_rules_with_row_count(spec: TableSpec) -> DataFrame:
        rule_names = F.lit([check.rule_name for check in checks if check.spec == spec])
        row_count = tables.read(spec).agg(F.count("*").alias("n_rows"))
        return row_count.select(
            F.lit(spec.name).alias("table_name"),
            F.explode(rule_names).alias("rule_name"),
            "n_rows",
        )

    rules = union_all(
        map(list_rules_with_row_count, dict.fromkeys(check.spec for check in checks))
    )
    return rules.join(counts, ["table_name", "rule_name"], "left").fillna(
        {"n_violations": 0}
    )


def _build_foreign_key_check(
    rule_name: str, tables: TableSource, spec: TableSpec, column: str
) -> Check:
    parent = tables.read(ALL_TABLES[spec.field(column).parent])
    child = tables.read(spec).dropna(subset=column)
    flagged = flag_matches(child, parent, [column], spec.primary_key[0], "has_parent")
    return Check(rule_name, spec, flagged.filter(~F.col("has_parent")))


def _build_table_constraint_checks(tables: TableSource, spec: TableSpec) -> list[Check]:
    """Build the constraint checks for one table.

    One scan finds all duplicate and orphaned key values, and a second finds the violating rows.
    """
    rules = {
        "required": any_null(field.name for field in spec.fields if field.required)
    }
    if limits := spec.length_limits():
        rules["max_length"] = any_exceeds_length(limits)
    unique_keys = {"primary_key": spec.primary_key}
    if spec.key != spec.primary_key:
        unique_keys["unique_key"] = spec.key
    foreign_keys = {
        f"link_to_{field.parent}": field for field in spec.fields if field.parent
    }

    # Imported history is exempt because its lineage column, the last part of the key, is null.
    key_exprs = {
        name: F.when(F.isnotnull(key[-1]), F.struct(*key))
        for name, key in unique_keys.items()
    }
    key_exprs |= {name: F.col(field.name) for name, field in foreign_keys.items()}
    df = tables.read(spec).withColumns(key_exprs)
    counts = df.groupingSets([[name] for name in key_exprs], *key_exprs).count()
    is_foreign_key = [F.isnotnull(name) for name in foreign_keys]
    with held(
        counts.filter(any_of([F.col("count") > 1, *is_foreign_key]))
    ) as keys_to_check:
        for name in key_exprs:
            invalid_keys = keys_to_check.select(name).dropna()
            if field := foreign_keys.get(name):
                parent = tables.read(ALL_TABLES[field.parent]).withColumnRenamed(
                    field.name, name
                )
                invalid_keys = invalid_keys.join(parent, name, "left_anti")
            rules[name] = F.lit(False)
            if not invalid_keys.isEmpty():
                df = flag_matches(
                    df, invalid_keys, [name], spec.primary_key[0], f"breaks_{name}"
                )
                rules[name] = F.col(f"breaks_{name}")
        failed_rule = F.explode(broken_rules(rules)).alias("rule_name")
        violations = materialize(df.select(*spec.primary_key, failed_rule))
    return [
        Check(name, spec, violations.filter(F.col("rule_name") == name))
        for name in rules
    ]
