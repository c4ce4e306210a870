"""Connected components for small in-memory graphs and distributed edge DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.groups import prepare_for_skew_join
from tarnhouse.session import materialize_as_table, materialize_with_metrics


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's smallest node, `root`, given edges to a smaller `parent`.

    Each iteration links a node to its smallest parent, moves its other edges to that parent, and shortcuts to the
    grandparent (Liu and Tarjan, 2019), so the iteration count is logarithmic in the longest path. Each node's edges
    are partially aggregated before the shuffle, and skewed joins on high-degree nodes can be split.
    """
    edges = materialize_as_table(edges.select("node", "parent").where("parent < node"))
    while True:
        min_parents = prepare_for_skew_join(edges.groupBy("node").agg(F.min("parent")))
        joined = edges.join(min_parents.toDF("node", "smallest"), "node")
        joined = joined.join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        endpoints = F.expr("IF(parent = smallest, node, smallest)"), F.coalesce(
            "grandparent", "parent"
        )
        updated_edges = (
            joined.groupBy(
                F.greatest(*endpoints).alias("node"),
                F.least(*endpoints).alias("parent"),
            )
            .agg(
                F.expr(
                    "bool_or(parent <> smallest OR grandparent IS NOT NULL) AS has_moved"
                )
            )
            .withColumn("is_link", F.expr("parent < node"))
        )
        materialized, metrics = materialize_with_metrics(
            updated_edges, materialize_as_table, n_moved=F.count_if("has_moved")
        )
        edges = materialized.where("is_link").select("node", "parent")
        if not metrics["n_moved"]:
            return edges.toDF("node", "root")
