"""Greedy matching under two unique key constraints, without processing every row sequentially."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.dedupe import first_per_key
from marketlake.operators.joins import union_all, null_safe_anti_join
from marketlake.sources.scratch import materialize, replace_materialized

ROWS_IN_TURN = 1_000


def greedy_match(
    candidates_df: DataFrame,
    key: Sequence[str],
    other_key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Accept rows in `order`, skipping any that share either key with an accepted row.

    Each iteration accepts all rows that rank first for both keys and drops their conflicts. A
    rejected row reserves neither key, so it can unblock a later row. To avoid one iteration per
    link in such a chain, each iteration also matches the first `ROWS_IN_TURN` rows sequentially.
    """
    pending_df = materialize(candidates_df)
    accepted_dfs = []
    while not pending_df.isEmpty():
        first_by_key_df = first_per_key(pending_df, key, order).select(*order)
        first_by_other_key_df = first_per_key(pending_df, other_key, order).select(
            *order
        )
        accepted_ids_df = first_by_key_df.intersect(first_by_other_key_df).union(
            _match_sequentially(pending_df, key, other_key, order)
        )
        accepted_df = materialize(
            pending_df.join(accepted_ids_df, list(order), "left_semi")
        )
        accepted_dfs.append(accepted_df)
        remaining_df = null_safe_anti_join(
            null_safe_anti_join(pending_df, accepted_df, key), accepted_df, other_key
        )
        pending_df = replace_materialized(pending_df, remaining_df)
    return union_all([pending_df, *accepted_dfs])


def _match_sequentially(
    pending_df: DataFrame,
    key: Sequence[str],
    other_key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the `order` columns of matches among the earliest rows, unaffected by later rows."""

    def append_if_unique(acc: Column, row: Column) -> Column:
        has_conflict = F.array_contains(acc["a"], row["a"]) | F.array_contains(
            acc["b"], row["b"]
        )
        return F.when(has_conflict, acc).otherwise(F.concat(acc, F.array(row)))

    candidate = F.struct(
        F.struct(*order).alias("turn"),
        F.struct(*key).alias("a"),
        F.struct(*other_key).alias("b"),
    )
    return (
        pending_df.orderBy(*order)
        .limit(ROWS_IN_TURN)
        .agg(F.sort_array(F.collect_list(candidate)).alias("queue"))
        .select(
            F.inline(
                F.aggregate("queue", F.slice("queue", 1, 0), append_if_unique)["turn"]
            )
        )
    )
