"""Shortest paths over a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.groups import prepare_for_skew_join
from tarnhouse.session import (
    materialize_as_table,
    materialize_with_metrics,
    get_parallelism,
)

# Nodes with fewer edges than this are not worth salting across tasks.
MIN_HUB_EDGES = 10_000


def compute_hop_distances(
    edges: DataFrame, start_nodes: DataFrame, hops_per_pass: int = 10
) -> DataFrame:
    """Return each reachable `node` with its minimum hop count (`depth`) from any start node.

    `edges` must hold distinct (`source`, `target`) pairs and `start_nodes` distinct `node` values. Each pass expands
    the frontier by `hops_per_pass` hops before materializing, then prunes the edges of settled nodes and collapses
    chains by pointer doubling. Later passes therefore process little data, and an n-node chain takes about log n steps.
    """
    edges = edges.where("source <> target").join(
        start_nodes.selectExpr("node AS target"), "target", "left_anti"
    )
    edges, n_edges = _materialize_edges(
        edges.selectExpr("source", "target", "1L AS length")
    )
    reached, settled = (
        start_nodes.selectExpr("node", "0L AS depth", "true AS is_frontier"),
        [],
    )
    is_settled = F.lit(True)
    while True:
        hubs = find_hubs(edges, n_edges)
        traversal_edges = _build_traversal_edges(
            edges, reached.where(~is_settled), hubs
        )
        for _ in range(hops_per_pass):
            reached = _hop(reached, traversal_edges, hubs)
        min_frontier_depth = F.expr("min(IF(is_frontier, depth, NULL))")
        reached, metrics = materialize_with_metrics(
            reached, materialize_as_table, nearest=min_frontier_depth
        )
        if metrics["nearest"] is None:
            distance_dfs = [
                df.selectExpr("node", "int(depth)") for df in (*settled, reached)
            ]
            return reduce(
                DataFrame.union,
                distance_dfs,
                start_nodes.selectExpr("node", "0 AS depth"),
            )
        # Every undiscovered path is longer than the minimum frontier depth, so depths up to it are final.
        is_settled = F.col("depth") <= metrics["nearest"]
        settled.append(reached.where(is_settled))
        closed_set = (
            settled[-1]
            .select("node", "is_frontier")
            .union(start_nodes.selectExpr("node", "false"))
        )
        edges = edges.join(
            closed_set.selectExpr("node AS target"), "target", "left_anti"
        )
        edges = edges.join(
            closed_set.where("NOT is_frontier").selectExpr("node AS source"),
            "source",
            "left_anti",
        )
        reached = reached.where(F.col("is_frontier") | ~is_settled)
        edges, n_edges = _materialize_edges(edges)
        edges = _collapse_chains(edges, n_edges, reached)


def find_hubs(edges: DataFrame, n_edges: int) -> list:
    """Return the source nodes with more than one task's share of the edges. There are always fewer hubs than tasks."""
    threshold = max(n_edges / get_parallelism(edges.sparkSession), MIN_HUB_EDGES)
    hub_degrees = edges.groupBy("source").count().where(F.col("count") > threshold)
    return [row.source for row in hub_degrees.collect()] if n_edges > threshold else []


def salt_hub_edges(edges: DataFrame, hubs: list) -> DataFrame:
    """Add a salt column, `lane`, for partitioning edges by (`source`, `lane`). Edges from non-hub nodes get salt 0."""
    salt = F.pmod(F.xxhash64("target"), F.lit(get_parallelism(edges.sparkSession)))
    return edges.withColumn(
        "lane", F.when(F.col("source").isin(hubs), salt).otherwise(0)
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        edges, materialize_as_table, n_edges=F.count("*")
    )
    return materialized, metrics["n_edges"]


def _build_traversal_edges(
    edges: DataFrame, unsettled: DataFrame, hubs: list
) -> DataFrame:
    # Zero-length self-loops retain nodes that were already reached. Each hop then references the previous one only
    # once, which keeps the query plan of a pass linear.
    nodes = edges.select("target").union(unsettled.select("node")).distinct()
    self_loops = nodes.selectExpr("target AS source", "target", "0L AS length")
    return (
        salt_hub_edges(edges.unionByName(self_loops), hubs)
        if hubs
        else edges.unionByName(self_loops)
    )


def _hop(reached: DataFrame, steps: DataFrame, hubs: list) -> DataFrame:
    """Expand the frontier by one hop. Nodes whose depth improved form the next frontier."""
    sources = reached.withColumnRenamed("node", "source")
    if hubs:
        max_salt = F.when(
            F.col("source").isin(hubs), get_parallelism(reached.sparkSession) - 1
        ).otherwise(0)
        sources = sources.withColumn("lane", F.explode(F.sequence(F.lit(0), max_salt)))
    # The lowest bit is 1 for a real edge and 0 for a self-loop, so the existing depth wins ties.
    return (
        steps.join(sources, ["source", "lane"] if hubs else "source")
        .where("length = 0 OR is_frontier")
        .groupBy(F.col("target").alias("node"))
        .agg(F.expr("min(2 * (depth + length) + int(length > 0)) AS best"))
        .selectExpr("node", "best DIV 2 AS depth", "best % 2 = 1 AS is_frontier")
    )


def _collapse_chains(edges: DataFrame, n_edges: int, reached: DataFrame) -> DataFrame:
    """Extend each edge backwards while its source has a single predecessor, doubling the span on every pass.

    A shortest path never arrives from the edge's own target, so bidirectional chains collapse as well.
    """
    in_edge = F.struct("source", "length")
    sole_in_edge = F.expr(
        "CASE WHEN other.source IN (one.source, target) THEN one WHEN one.source = target THEN other END"
    )
    for _ in range(n_edges.bit_length()):
        in_edges = edges.groupBy("target").agg(
            F.count("*"), F.min(in_edge), F.max(in_edge)
        )
        in_edges = in_edges.toDF("node", "n_ways", "one", "other")
        candidates = in_edges.where("n_ways <= 2").join(reached, "node", "left_anti")
        extended = edges.join(
            prepare_for_skew_join(candidates), F.expr("source = node"), "left"
        ).withColumn("way", sole_in_edge)
        extended = extended.selectExpr(
            "coalesce(way.source, source) AS source",
            "target",
            "length + coalesce(way.length, 0) AS length",
            "way.length AS lead",
        )
        materialized, metrics = materialize_with_metrics(
            extended, materialize_as_table, n_moved=F.count("lead")
        )
        edges = materialized.drop("lead").where("source <> target")
        if not metrics["n_moved"]:
            break
    return edges
