"""Co-occurrence graph metrics for items in baskets, such as tickers in articles."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import (
    SaltedRows,
    fits_broadcast,
    lookup_join,
    tiled_join,
)
from marketlake.sources.scratch import materialize, replace_materialized

# Each cycle cuts the error about 30-fold. Ranks are then materialized and checked for convergence.
STEPS_PER_CYCLE = 7
MAX_CYCLES = 50

_WORD_BITS = 64
_POOL = ("pool", "is_own")


def distinct_baskets(occurrences: DataFrame, basket: str, item: str) -> DataFrame:
    """Return one row per `item` in each distinct itemset, with `basket_id`, `size` and `weight`.

    Identical baskets are deduplicated and counted in `weight`, so downstream work scales with the
    number of distinct itemsets. Each basket comes from one record's list, so it fits in a row.
    """
    itemsets = (
        occurrences.groupBy(basket)
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
        .groupBy("items")
        .agg(F.min(basket).alias("basket_id"), F.count("*").alias("weight"))
        .withColumn("size", F.size("items"))
    )
    return materialize(
        itemsets.select("basket_id", "size", "weight", F.explode("items").alias("item"))
    )


def pair_overlaps(basket_items: DataFrame) -> DataFrame:
    """Return count `n_both` and Jaccard `overlap` for each co-occurring pair `item_a` < `item_b`."""
    cooccurring = basket_items.filter(F.col("size") > 1)
    pairs = materialize(
        tiled_join(
            cooccurring.select("basket_id", "weight", F.col("item").alias("item_a")),
            cooccurring.select("basket_id", F.col("item").alias("item_b")),
            "basket_id",
            left_id="item_a",
            right_id="item_b",
        )
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("n_both"))
    )
    item_counts = basket_items.groupBy("item").agg(F.sum("weight"))
    pairs = lookup_join(
        pairs, item_counts.toDF("item_a", "n_a"), ["item_a"], spread_by="item_b"
    )
    pairs = lookup_join(
        pairs, item_counts.toDF("item_b", "n_b"), ["item_b"], spread_by="item_a"
    )
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return pairs.select("item_a", "item_b", "n_both", jaccard.alias("overlap"))


def centrality(
    basket_items: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return degree `n_partners` and weighted PageRank `influence` for each co-occurring `item`.

    An edge's weight is the number of baskets containing both items. The edge list is never built;
    all computation uses basket membership. Each score is accurate to the relative `tolerance`.
    """
    cooccurring = basket_items.filter(F.col("size") > 1)
    nodes = materialize(
        cooccurring.groupBy("item")
        .agg(
            F.sum("weight").alias("n_baskets"),
            F.sum(F.col("weight") * (F.col("size") - 1)).alias("strength"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    cooccurring = materialize(
        lookup_join(cooccurring, nodes, ["item"], spread_by="basket_id").drop("item")
    )
    return (
        nodes.join(_count_partners(cooccurring), "node")
        .join(_compute_pagerank(cooccurring, nodes, damping, tolerance), "node")
        .select("item", "n_partners", "influence")
    )


def _count_partners(basket_items: DataFrame) -> DataFrame:
    """Compute each node's exact degree from the union of its baskets, stored as sparse bitmaps."""
    bit = F.expr(f"shiftleft(1L, CAST(node % {_WORD_BITS} AS int))")
    word_no = F.expr(f"node DIV {_WORD_BITS}").alias("word_no")
    bitmap_words = basket_items.groupBy("basket_id", word_no).agg(
        F.bit_or(bit).alias("word")
    )
    return (
        tiled_join(
            basket_items.select("basket_id", "node"),
            bitmap_words,
            "basket_id",
            "node",
            "word_no",
        )
        .groupBy("node", "word_no")
        .agg(F.bit_count(F.bit_or("word")).alias("n_nodes"))
        .groupBy("node")
        .agg((F.sum("n_nodes") - 1).alias("n_partners"))
    )


def _compute_pagerank(
    basket_items: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank by Chebyshev iteration, which is three times as fast as power iteration."""
    n_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("influence"))
    teleport = (1 - damping) / n_nodes
    join_flows = _make_node_joiner(
        materialize(_build_flows(basket_items, nodes, damping)), nodes
    )
    pool_total = F.sum(F.col("influence") * F.col("paid")).over(
        Window.partitionBy(*_POOL)
    )
    residual = teleport + F.sum(F.col("level") * F.col("drawn"))

    def update_ranks(ranks: DataFrame, step_size: float) -> DataFrame:
        influence = F.max("influence") + step_size * residual
        return (
            join_flows(ranks.select("node", "influence"))
            .withColumn("level", pool_total)
            .groupBy("node")
            .agg(influence.alias("influence"), residual.alias("residual"))
        )

    angles = [math.pi * (k + 0.5) / STEPS_PER_CYCLE for k in range(STEPS_PER_CYCLE)]
    initial_rank = teleport + damping * F.col("strength") / total_strength
    ranks = materialize(nodes.select("node", initial_rank.alias("influence")))
    for _ in range(MAX_CYCLES):
        next_ranks = ranks
        for angle in angles:
            next_ranks = update_ranks(next_ranks, 1 / (1 - damping * math.cos(angle)))
        ranks = replace_materialized(ranks, update_ranks(next_ranks, 1.0))
        if _has_converged(ranks.join(nodes, "node"), teleport, damping, tolerance):
            return ranks
    raise ArithmeticError(
        f"Influence did not settle to {tolerance} in {MAX_CYCLES} cycles"
    )


def _make_node_joiner(
    flows: DataFrame, nodes: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins per-node rows to `flows`, choosing the join strategy once.

    If those rows can be broadcast, `flows` is repartitioned by pool once and reused across steps.
    """
    if not fits_broadcast(nodes):
        return SaltedRows(flows, ["node"], spread_by="pool").join
    partitioned_flows = flows.repartition(*_POOL)
    return lambda ranks: partitioned_flows.join(F.broadcast(ranks), "node")


def _has_converged(
    ranks: DataFrame, teleport: float, damping: float, tolerance: float
) -> bool:
    """Return whether the residuals guarantee that every rank is within `tolerance`.

    Errors are a non-negative linear map of the residuals. It maps `teleport` to the true ranks and
    scales node strengths by `1 / (1 - damping)`. Bounding the residuals by a small multiple of
    those two vectors therefore bounds the relative error of every rank.
    """
    relative_bound = tolerance / (2 + tolerance)
    max_excess, min_rank_per_strength = ranks.agg(
        F.max((F.abs("residual") - relative_bound * teleport) / F.col("strength")),
        F.min(F.col("influence") / F.col("strength")),
    ).first()
    return max_excess <= relative_bound * (1 - damping) * min_rank_per_strength


def _build_flows(
    basket_items: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build the node-to-pool (`paid`) and pool-to-node (`drawn`) weights used to propagate rank.

    Each basket is a pool that sums its members' contributions. Each node also has its own pool,
    which subtracts its self-contribution and current rank, so that its incoming flows plus the
    teleport term sum to its residual.
    """
    basket_flows = basket_items.select(
        "node",
        F.col("basket_id").alias("pool"),
        F.lit(False).alias("is_own"),
        (1 / F.col("strength")).alias("paid"),
        (damping * F.col("weight")).alias("drawn"),
    )
    self_correction = damping * F.col("n_baskets") / F.col("strength") + 1
    return basket_flows.union(
        nodes.select("node", "node", F.lit(True), F.lit(1.0), -self_correction)
    )
