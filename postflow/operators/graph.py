"""Iterative graph algorithms built from joins and aggregations.

Every step is materialized to shared storage, so plans stay short and executor loss recomputes at most one step.
High-degree nodes are expected: joins use ``skew_aware_join``, and neighbours are aggregated, never collected as lists.
"""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.joins import fits_broadcast, skew_aware_join, repeated_lookup
from postflow.operators.keyed import semi_join
from postflow.operators.lineage import (
    materialize,
    materialize_with_metrics,
    materialize_parquet_with_metrics,
)


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow ``node -> target`` links, one per node, to the root: a target with no outgoing link.

    Returns ``node``, its root as ``end`` and the ``depth`` in links; both are null if the path enters a cycle.
    Each iteration extends a path with the path that starts at its current target (pointer
    jumping), so a chain of n links needs about log2(n) iterations.
    """
    initial = links.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("ended"),
    )
    active, metrics = materialize_parquet_with_metrics(initial, n=F.count("*"))
    n_links = n_active = metrics["n"]
    resolved: list[DataFrame] = []
    while n_active:
        next_hops = reduce(DataFrame.union, resolved, active).toDF(
            "target", "further", "extra", "ends"
        )
        n_next_hops = n_links
        if not fits_broadcast(next_hops, n_links) and fits_broadcast(active, n_active):
            next_hops = semi_join(next_hops, F.broadcast(active), ["target"])
            n_next_hops = n_active
        extended = skew_aware_join(
            active, next_hops, "target", "left", n_next_hops
        ).selectExpr(
            "node",
            "coalesce(further, target) AS target",
            "depth + coalesce(extra, 0) AS depth",
            "coalesce(ends, true) AS ended",
        )
        paths, metrics = materialize_parquet_with_metrics(
            extended, n_ended=F.count_if("ended")
        )
        if not metrics["n_ended"]:
            # Every iteration resolves the shortest path that has a root, so all remaining paths lead into cycles.
            break
        resolved.append(paths.where("ended"))
        active = paths.where("NOT ended")
        n_active = n_active - metrics["n_ended"]
    paths = reduce(DataFrame.union, resolved, active)
    return paths.selectExpr(
        "node", "IF(ended, target, NULL) AS `end`", "IF(ended, depth, NULL) AS depth"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and component ``size`` for distinct ``high``, ``low`` links with ``high > low``.

    A component is identified by its minimum node. Links are rewired until each component is a star around
    that node, by the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of links never grows, and long paths shrink geometrically.
    """
    links, metrics = materialize_parquet_with_metrics(links, n=F.count("*"))
    unchanged_steps = 0
    for step in cycle([_large_star, _small_star]):
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links, metrics = materialize_parquet_with_metrics(
            step(links, least, metrics["n"]), n=F.count("*"), moved=F.count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    members = links.selectExpr("high AS node", "low AS component")
    sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
    with_sizes = skew_aware_join(members, sizes, "component", n_entries=metrics["n"])
    return with_sizes.unionByName(sizes.withColumn("node", F.col("component"))).select(
        "node", "component", "size"
    )


def _large_star(links: DataFrame, least: DataFrame, n_links: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_aware_join(
        links, least.withColumnRenamed("high", "low"), "low", "left", n_links
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame, least: DataFrame, n_links: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(links, least, "high", n_entries=n_links)
    rewired = joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low", "low != least AS moved"
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Run weighted PageRank on ``source``, ``target``, ``weight`` edges; return ``node``, ``in_weight`` and ``score``.

    Scores sum to 1, and dangling nodes (no outgoing edges) distribute theirs evenly across all nodes. During
    iteration, ranks are scaled to average 1. Once none changes by more than ``tolerance * (1 - damping)``, the
    total remaining change stays below ``tolerance`` times the node's exact rank, which bounds the relative
    error of every score, not just of their sum.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out_weight, in_weight)"
    )
    weights = [
        F.sum("out_weight").alias("out_weight"),
        F.sum("in_weight").alias("in_weight"),
    ]
    dangling_rank = F.expr("sum(IF(out_weight = 0, rank, 0))")
    nodes = endpoints.groupBy("node").agg(*weights, F.lit(1.0).alias("rank"))
    nodes, metrics = materialize_with_metrics(
        nodes, n=F.count("*"), stranded=dangling_rank
    )
    n_nodes = metrics["n"]
    with repeated_lookup(
        edges, "source", fits_broadcast(nodes.select("node", "rank"), n_nodes)
    ) as join_edges:
        while n_nodes:
            normalized_ranks = nodes.where("out_weight > 0").selectExpr(
                "node AS source", "rank / out_weight AS share"
            )
            contributions = join_edges(normalized_ranks).selectExpr(
                "target AS node", "share * weight AS flow"
            )
            base_rank = 1 - damping + damping * metrics["stranded"] / n_nodes
            rank = F.zeroifnull(F.sum("flow")) * damping + base_rank
            ranked = (
                nodes.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(*weights, F.max("rank").alias("before"), rank.alias("rank"))
            )
            nodes, metrics = materialize_with_metrics(
                ranked, stranded=dangling_rank, move=F.expr("max(abs(rank - before))")
            )
            if metrics["move"] <= tolerance * (1 - damping):
                break
    return nodes.select(
        "node", "in_weight", F.try_divide("rank", F.lit(n_nodes)).alias("score")
    )
