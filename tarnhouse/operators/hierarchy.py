"""Operations on hierarchies stored as one (`node`, `parent`) row per node, of any depth and possibly with cycles.

Traversal uses pointer doubling, so a chain of a million nodes takes twenty passes and there is never
more than one row per node. A node with a null or unknown parent is a root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.groups import prepare_for_skew_join, with_group_totals
from tarnhouse.session import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each `node` with its root (`top`) and its distance from it (`hops`). Both are null on or below a cycle."""
    ancestors, _ = _traverse_ancestors(nodes.select("node", "parent"), amounts=[])
    return ancestors.selectExpr(
        "node", "IF(at_top, ancestor, NULL) AS top", "IF(at_top, hops, NULL) AS hops"
    )


def roll_up(nodes: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Return each `node` with `n_ancestors`, `n_descendants` and each amount summed over it and its descendants.

    Amounts must not be null. Nodes in a cycle are all ancestors of each other and are counted once.
    """
    sum_cols = [*amounts, "_size"]
    nodes = nodes.select(
        "node", "parent", *amounts, F.lit(1).cast("bigint").alias("_size")
    )
    totals, n_rootless = _traverse_ancestors(nodes, sum_cols)
    if n_rootless:
        rootless_nodes = nodes.join(totals.where("NOT at_top"), "node", "left_semi")
        totals = totals.where("at_top").unionByName(
            _roll_up_into_cycles(rootless_nodes, n_rootless, sum_cols),
            allowMissingColumns=True,
        )
    return totals.select(
        "node",
        F.col("hops").alias("n_ancestors"),
        F.expr("_size - 1 AS n_descendants"),
        *amounts,
    )


def _traverse_ancestors(
    nodes: DataFrame, amounts: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each node's furthest reached `ancestor`, `hops` and `at_top`, plus the number of nodes without a root.

    After k passes, an unresolved node points exactly 2^k levels up, and every node's amounts include its
    descendants fewer than 2^k levels down. Propagating those amounts to the ancestor doubles that range.
    """
    valid_parents = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    state = nodes.join(valid_parents, "parent", "left").selectExpr(
        "node",
        "IF(has_parent, parent, node) AS ancestor",
        "IF(has_parent, 1L, 0L) AS hops",
        "has_parent IS NULL AS at_top",
        *amounts,
    )
    n_unresolved = None
    while True:
        state, metrics = materialize_with_metrics(
            state, materialize_as_table, n_climbing=F.expr("count_if(NOT at_top)")
        )
        # Each pass resolves at least one node while any can still reach a root, so an unchanged count means we're done.
        if metrics["n_climbing"] in (0, n_unresolved):
            return state, metrics["n_climbing"]
        n_unresolved = metrics["n_climbing"]
        unresolved = state.where("NOT at_top")
        jumps = state.selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "hops AS more",
            "at_top AS arrives",
        )
        advanced = unresolved.join(jumps, "ancestor").selectExpr(
            "node", "further", "hops + more", "arrives", *amounts
        )
        state = state.where("at_top").union(advanced)
        if amounts:
            state = _propagate_to_ancestors(state, unresolved, amounts)


def _propagate_to_ancestors(
    state: DataFrame, unresolved: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    amount_sums = F.struct(*(F.sum(name).alias(name) for name in amounts)).alias(
        "received"
    )
    contributions = unresolved.groupBy(F.col("ancestor").alias("node")).agg(amount_sums)
    updated_amounts = {
        name: F.expr(f"{name} + coalesce(received.{name}, 0)").cast(
            state.schema[name].dataType
        )
        for name in amounts
    }
    return (
        state.join(contributions, "node", "left")
        .withColumns(updated_amounts)
        .drop("received")
    )


def _find_cycles(rootless_nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Return each `node` that lies on a cycle, with the cycle's smallest node as its `cycle` ID.

    A walk of `n_nodes` steps always ends on a cycle, and covers the entire cycle if it starts on one.
    """
    walks = materialize_as_table(
        rootless_nodes.selectExpr("node", "parent AS reached", "node AS cycle")
    )
    for _ in range(n_nodes.bit_length()):
        jumps = walks.selectExpr(
            "node AS reached", "reached AS further", "cycle AS seen"
        )
        doubled = walks.join(jumps, "reached").selectExpr(
            "node", "further AS reached", "least(cycle, seen) AS cycle"
        )
        walks = materialize_as_table(doubled)
    return walks.select("node", "cycle").join(
        walks.selectExpr("reached AS node").distinct(), "node"
    )


def _roll_up_into_cycles(
    rootless_nodes: DataFrame, n_nodes: int, amounts: Sequence[str]
) -> DataFrame:
    """Roll up amounts with every cycle node treated as a root, then assign each cycle's total to all of its nodes."""
    cycles = materialize(_find_cycles(rootless_nodes, n_nodes))
    forest = rootless_nodes.join(cycles, "node", "left").withColumn(
        "parent", F.expr("IF(cycle IS NULL, parent, NULL)")
    )
    subtrees, _ = _traverse_ancestors(forest, amounts)
    members = subtrees.join(cycles, "node").withColumn("one", F.lit(1))
    cycle_totals = with_group_totals(
        members,
        "cycle",
        "node",
        length="one",
        **{f"all{name}": name for name in amounts},
    )
    on_cycle = cycle_totals.selectExpr(
        "node", "length - 1 AS hops", *(f"all{name} AS {name}" for name in amounts)
    )
    entry_nodes = prepare_for_skew_join(
        on_cycle.selectExpr("node AS ancestor", "hops AS around")
    )
    below_cycle = (
        subtrees.where("hops > 0")
        .join(entry_nodes, "ancestor")
        .selectExpr("node", "hops + around", *amounts)
    )
    return on_cycle.union(below_cycle)
