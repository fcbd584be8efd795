"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.operators.joins import skew_join
from takerate.session import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each iteration merges every node into the
    lowest-hash node among itself and its neighbours. The graph shrinks by a constant factor on
    average, so even a long chain converges in a logarithmic number of iterations, and fully
    contracted components need no further work. The first iteration orders by node ID instead,
    which immediately contracts any star centred on its smallest node. Nodes that have only
    self-loops are excluded.
    """
    merges: list[DataFrame] = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        merges.append(_choose_merges(edges, seed=len(merges)))
        edges = _simplify_edges(
            _apply_merges(_apply_merges(edges, "a", merges[-1]), "b", merges[-1])
        )
    if not merges:
        return edges.toDF("node", "component")

    # Later iterations are smaller, so resolving labels in reverse joins each large table only once.
    labels = merges.pop()
    while merges:
        labels = _apply_merges(merges.pop(), "component", labels)
    return labels.select("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in ("a", "b")
    }
    ranked_endpoints = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return checkpoint(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    )


def _apply_merges(df: DataFrame, node_col: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into."""
    node_mapping = merges.select(
        F.col("node").alias(node_col), F.col("component").alias("_into")
    )
    joined = skew_join(df, node_mapping, [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_into", node_col)).drop("_into")
