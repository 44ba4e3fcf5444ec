"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import lookup_join
from marketlake.sources.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node`, given undirected edges (`a`, `b`).

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    contracts the graph to those representatives. The graph shrinks by a constant fraction each
    time, so even a long chain needs only O(log n) iterations. Each component is labelled with one
    of its nodes.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        contracted_edges = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges = replace_materialized(edges, _normalize_edges(contracted_edges))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "component", labels)
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("rank"), F.col(node).alias("node")
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_key("a"), rank_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(pairs: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` of the two-column `pairs` with its label, if it has one."""
    (other_column,) = set(pairs.columns) - {column}
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = lookup_join(pairs, lookup, [column], spread_by=other_column, how="left")
    return joined.select(other_column, F.coalesce("_label", column).alias(column))
