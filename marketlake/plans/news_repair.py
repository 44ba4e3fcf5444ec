"""Remove duplicate news rows and orphaned facts left by a loader that didn't enforce keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.concurrency import run_concurrently
from marketlake.operators.joins import lookup_join, disable_broadcast, union_all
from marketlake.operators.rules import REASON, Rules, filter_valid_rows, apply_rules
from marketlake.schemas import (
    DIM_COMPANIES,
    DIM_NEWS,
    DIM_TOPICS,
    FACT_NEWS_COMPANIES,
    FACT_NEWS_TOPICS,
    NEWS_FACTS,
    Field,
    TableSpec,
)
from marketlake.sources.scratch import held
from marketlake.sources.warehouse import Warehouse

ARTICLE_KEY = ("title", "url", "published_at")


def removed_rows_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the audit table storing each removed row once, with a count and reason."""
    audit_fields = (
        Field(REASON),
        Field("replaced_by", "bigint"),
        Field("n_rows", "bigint"),
    )
    return spec.extended(
        *audit_fields, name=f"removed_{spec.name}", key=(REASON, spec.id), id=None
    )


def repair_news(warehouse: Warehouse) -> None:
    """Deduplicate articles, keeping one fact per topic and per ticker for each article.

    Articles with the same non-null title, url and publication time are duplicates. Facts with no
    matching article, topic or company are removed. Topics are compared by name and companies by
    ticker. Among duplicates, the row with the lowest id is kept.

    Removed rows are audited before each overwrite, and facts are remapped before any article is
    removed, so an interrupted repair loses no data and can be rerun. Clean tables aren't rewritten.
    """
    with held(
        _with_survivor_id(warehouse.read(DIM_NEWS), ARTICLE_KEY, DIM_NEWS)
    ) as articles:
        id_mapping = articles.select("news_id", F.col("replaced_by").alias("article"))
        run_concurrently(
            lambda: _repair_facts(
                warehouse, FACT_NEWS_TOPICS, id_mapping, DIM_TOPICS, "topic_name"
            ),
            lambda: _repair_facts(
                warehouse, FACT_NEWS_COMPANIES, id_mapping, DIM_COMPANIES, "ticker"
            ),
        )
        duplicate_rules = {"copy_of_article": F.col("replaced_by") != F.col("news_id")}
        df = articles.withColumns({"n_rows": F.lit(1), "article": F.col("replaced_by")})
        _rewrite_table(warehouse, DIM_NEWS, df, duplicate_rules)


def get_surviving_rows(warehouse: Warehouse) -> DataFrame:
    """Return each article and fact with its `news_id` and merged duplicate count, `n_merged`."""

    def get_table_survivors(spec: TableSpec) -> DataFrame:
        removed = warehouse.read(removed_rows_spec(spec)).groupBy(
            F.col("replaced_by").alias("row_id")
        )
        merge_counts = removed.agg(F.sum("n_rows").alias("n_merged"))
        survivors = warehouse.read(spec).withColumn("row_id", F.col(spec.id))
        return survivors.join(disable_broadcast(merge_counts), "row_id", "left").select(
            F.lit(spec.name).alias("table_name"),
            "row_id",
            "news_id",
            F.zeroifnull("n_merged").alias("n_merged"),
        )

    return union_all(map(get_table_survivors, (DIM_NEWS, *NEWS_FACTS)))


def _with_survivor_id(
    df: DataFrame, key_cols: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Add `replaced_by`: the lowest id per key, or the row's own id if any key column is null."""
    duplicate_keys = (
        df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min(spec.id).alias("replaced_by"), F.count("*").alias("n_alike"))
        .filter(F.col("n_alike") > 1)
        .drop("n_alike")
    )
    joined = lookup_join(df, duplicate_keys, key_cols, spread_by=spec.id, how="left")
    return joined.withColumn("replaced_by", F.coalesce("replaced_by", spec.id))


def _repair_facts(
    warehouse: Warehouse,
    fact_spec: TableSpec,
    id_mapping: DataFrame,
    dim_spec: TableSpec,
    natural_key: str,
) -> None:
    # Wrap the key in a struct so that nulls compare equal and differ from a missing dimension row.
    dim_keys = warehouse.read(dim_spec).select(
        dim_spec.id, F.struct(natural_key).alias("subject")
    )
    facts = (
        warehouse.read(fact_spec)
        .groupBy(fact_spec.columns)
        .agg(F.count("*").alias("n_rows"))
    )
    with (
        held(facts) as facts,
        held(
            lookup_join(facts, dim_keys, [dim_spec.id], fact_spec.id, "left")
        ) as with_dim_key,
        held(
            lookup_join(with_dim_key, id_mapping, ["news_id"], fact_spec.id, "left")
        ) as remapped,
    ):
        rules = {
            "no_article": F.isnull("article"),
            f"no_{dim_spec.id.removesuffix('_id')}": F.isnull("subject"),
            "repeated_fact": F.col("replaced_by") != F.col(fact_spec.id),
        }
        _rewrite_table(
            warehouse,
            fact_spec,
            _with_survivor_id(remapped, ["article", "subject"], fact_spec),
            rules,
        )


def _rewrite_table(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, rules: Rules
) -> None:
    """Overwrite a table with one copy of each valid row, remapping `news_id` to `article`."""
    with held(apply_rules(df, rules)) as validated:
        is_valid = F.isnull(REASON)
        removed = validated.withColumns(
            {
                "n_rows": F.col("n_rows") - is_valid.cast("int"),
                REASON: F.coalesce(REASON, F.lit("written_twice")),
                "replaced_by": F.when(is_valid, F.col(spec.id)).otherwise(
                    F.nullif("replaced_by", spec.id)
                ),
            }
        ).filter(F.col("n_rows") > 0)
        is_unchanged = (
            is_valid & (F.col("n_rows") == 1) & (F.col("article") == F.col("news_id"))
        )
        if not validated.filter(~is_unchanged).isEmpty():
            warehouse.table(removed_rows_spec(spec)).insert_missing(removed)
            survivors = filter_valid_rows(validated).withColumn(
                "news_id", F.col("article")
            )
            warehouse.table(spec).replace(survivors)
