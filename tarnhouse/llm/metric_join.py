"""Distributed metric-space join that recursively partitions cells around pivots until each fits in a task.

A member row holds its `cell` and `side` (see `voronoi`), its shingle set's id (`node`), the number of documents with
that set (`copies`), `n_shingles`, `claims` and `text`. Texts are shuffled rather than shingles, which are twice as
large.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import RaggedArray
from tarnhouse.llm.components import find_local_roots
from tarnhouse.llm.tasks import slice_by_bytes
from tarnhouse.llm.voronoi import (
    BOTH,
    CLIQUE,
    LEFT,
    N_PIVOTS,
    RIGHT,
    Cell,
    JaccardSpace,
)
from tarnhouse.operators.groups import prepare_for_skew_join
from tarnhouse.session import (
    materialize_as_table,
    materialize_with_metrics,
    get_parallelism,
)

_PASSTHROUGH_COLUMNS = ("node", "copies", "claims", "text", "load")
_MEMBER_SCHEMA = "cell string, side bigint, node bigint, copies bigint, claims array<bigint>, text string, load bigint"

# A member's load is its shingle count, padded and capped so that a full task's member count stays within these limits.
# This bounds the number of pairs in a cell of short texts, and lets a few texts share a task regardless of length.
_MOST_MEMBERS, _FEWEST_MEMBERS = 1_024, 8
# A cell that retains more than this fraction of its parent's load is too dense to split by pivots.
_MAX_SPLIT_COST_RATIO = 0.75


def join_cells(
    members: DataFrame,
    shingle_fn: Callable[[pa.Array], RaggedArray],
    percent: int,
    capacity: int,
) -> DataFrame:
    """Find all links (similar pairs) within each `cell`, holding about `capacity` shingles per task at a time.

    Links are aggregated rather than returned as pairs. Each task emits one row per linked `node`, with `n_links`, the
    number of links it found to documents of other nodes, and `parent`, the smallest node reachable through its links.
    """

    def build_space(rows: pa.Table) -> JaccardSpace:
        texts = rows["text"].combine_chunks()
        claims = rows["claims"].combine_chunks()
        sets = RaggedArray.concat(
            [shingle_fn(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )
        return JaccardSpace(
            sets,
            RaggedArray(claims.values.to_numpy(), claims.offsets.to_numpy()),
            percent,
        )

    load = F.least(
        F.col("n_shingles") + capacity // _MOST_MEMBERS,
        F.lit(max(capacity // _FEWEST_MEMBERS, 1)),
    )
    pending = members.withColumn("load", load).select(
        F.hex("cell").alias("cell"), F.lit(BOTH).alias("side"), *_PASSTHROUGH_COLUMNS
    )
    pending = pending.withColumn("parent_load", F.lit(math.inf))
    leaf_cells, cliques, total_load = [], [], 0
    while True:
        pending = materialize_as_table(pending)
        cliques.append(pending.where(F.col("side") == CLIQUE))
        pending = pending.where(F.col("side") != CLIQUE)
        oversized, metrics = _find_oversized_cells(pending, capacity)
        total_load += metrics["fitting_load"] or 0
        leaf_cells.append(
            pending.join(oversized, "cell", "left_anti")
            if metrics["n_large"]
            else pending
        )
        if metrics["n_dense"]:
            leaf_cells.append(
                _tile_dense_cells(pending.join(oversized.where("is_dense"), "cell"))
            )
        if metrics["n_large"] == metrics["n_dense"]:
            break
        pending = _split_large_cells(
            pending.join(oversized.where("NOT is_dense"), "cell"), build_space, capacity
        )

    small_cells = reduce(
        DataFrame.union,
        (df.select("cell", "side", *_PASSTHROUGH_COLUMNS) for df in leaf_cells),
    )
    linked_nodes = _join_small_cells(small_cells, build_space, total_load / capacity)
    return reduce(DataFrame.union, map(_join_cliques, cliques[1:]), linked_nodes)


def _find_oversized_cells(
    members: DataFrame, capacity: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the cells that exceed `capacity`, with their counts and the total load of cells not split further."""
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("n_members"),
        F.sum("load").alias("cell_load"),
        F.expr(
            f"sum(load) > {_MAX_SPLIT_COST_RATIO} * max(parent_load) AND sum(load) > {capacity} AS is_dense"
        ),
        F.expr(
            f"ceil(2 * sum(IF(side = {RIGHT}, 0, load)) / {capacity}) AS n_left_groups"
        ),
        F.expr(
            f"ceil(2 * sum(IF(side = {LEFT}, 0, load)) / {capacity}) AS n_right_groups"
        ),
    )
    is_large = F.col("cell_load") > capacity
    tiles_load = F.when(
        F.col("is_dense"), F.col("n_left_groups") * F.col("n_right_groups") * capacity
    )
    oversized, metrics = materialize_with_metrics(
        cell_stats,
        lambda df: materialize_as_table(df.where(is_large)),
        n_large=F.count_if(is_large),
        n_dense=F.count_if("is_dense"),
        fitting_load=F.sum(tiles_load.when(~is_large, F.col("cell_load"))),
    )
    return oversized, metrics


def _split_large_cells(
    members: DataFrame, build_space: Callable[[pa.Table], JaccardSpace], capacity: int
) -> DataFrame:
    """Split large cells into Voronoi regions and boundary windows, and return the members of each.

    Each task receives one partition of a cell together with the cell's pivots.
    """
    member_hash = F.xxhash64("cell", "node")
    members = members.withColumn("n_parts", F.ceil(2 * F.col("cell_load") / capacity))
    # Take the first member of each hash bucket as a pivot candidate, so each task shuffles only one row per bucket.
    candidates = (
        members.groupBy(
            "cell", "n_parts", F.pmod(member_hash, F.lit(N_PIVOTS)).alias("lane")
        )
        .agg(F.min(F.struct(member_hash, "text", "claims")).alias("first"))
        .selectExpr(
            "cell AS pivot_cell",
            "explode(sequence(0, n_parts - 1)) AS pivot_part",
            "lane",
            "first.*",
        )
    )

    def split_partition(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        space = build_space(
            pa.concat_tables(
                table.select(["text", "claims"])
                for table in (rows, pivots.sort_by("lane"))
            )
        )
        parent = Cell(np.arange(len(rows)), rows["side"].to_numpy())
        tables = []
        for name, child in space.divide(
            parent, len(rows) + np.arange(len(pivots))
        ).items():
            cell_ids = pa.repeat(
                f"{rows['cell'][0]}/{'.'.join(map(str, name))}", len(child.members)
            )
            passthrough = (
                rows.select([*_PASSTHROUGH_COLUMNS, "cell_load"])
                .take(child.members)
                .columns
            )
            tables.append(
                pa.table(
                    [cell_ids, child.sides, *passthrough],
                    ["cell", "side", *_PASSTHROUGH_COLUMNS, "parent_load"],
                )
            )
        return pa.concat_tables(tables)

    partitions = members.withColumn("part", F.pmod(member_hash, "n_parts")).groupBy(
        "cell", "part"
    )
    cogrouped = partitions.cogroup(candidates.groupBy("pivot_cell", "pivot_part"))
    return cogrouped.applyInArrow(
        split_partition, f"{_MEMBER_SCHEMA}, parent_load bigint"
    )


def _tile_dense_cells(members: DataFrame) -> DataFrame:
    """Hash-partition each side of a dense cell into groups, and create one cell per pair of left and right groups."""
    replicated = members.selectExpr(
        "*",
        f"pmod(xxhash64(cell, node), IF(side = {RIGHT}, n_right_groups, n_left_groups)) AS own",
        f"explode(sequence(-1, IF(side = {RIGHT}, n_left_groups, n_right_groups) - 1)) AS other",
    ).where("other >= 0")
    side_expr = f"CASE WHEN own < other THEN {LEFT} WHEN own > other THEN {RIGHT} ELSE {BOTH} END"
    with_sides = replicated.withColumn(
        "side", F.expr(f"IF(side = {BOTH}, {side_expr}, side)")
    )
    tile_expr = (
        f"IF(side = {RIGHT}, concat_ws('x', other, own), concat_ws('x', own, other))"
    )
    return with_sides.withColumn("cell", F.expr(f"concat_ws('/', cell, {tile_expr})"))


def _join_small_cells(
    members: DataFrame,
    build_space: Callable[[pa.Table], JaccardSpace],
    n_full_tasks: float,
) -> DataFrame:
    """Finish the join locally for cells that fit in a task. Cells are bucketed because most have only two members."""

    def join_bucket(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        space = build_space(rows)
        sides = rows["side"].to_numpy()
        copies = rows["copies"].to_numpy()
        nodes, row_to_node = np.unique(rows["node"].to_numpy(), return_inverse=True)
        row_to_cell = (
            rows["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        n_links = np.zeros(len(nodes), np.int64)
        parents = np.arange(len(rows))
        for cell_rows in np.split(
            np.argsort(row_to_cell, kind="stable"),
            np.cumsum(np.bincount(row_to_cell))[:-1],
        ):
            if links := list(space.links(Cell(cell_rows, sides[cell_rows]))):
                src, dst = map(np.concatenate, zip(*links))
                np.add.at(n_links, row_to_node[src], copies[dst])
                np.add.at(n_links, row_to_node[dst], copies[src])
                parents[cell_rows] = cell_rows[
                    find_local_roots(
                        len(cell_rows),
                        cell_rows.searchsorted(src),
                        cell_rows.searchsorted(dst),
                    )
                ]
        roots = find_local_roots(len(nodes), row_to_node, row_to_node[parents])
        return pa.table(
            {"node": nodes, "parent": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)

    n_tasks = get_parallelism(members.sparkSession)
    bucket_id = F.pmod(
        F.xxhash64("cell"), F.lit(4 * max(math.ceil(n_full_tasks), n_tasks))
    )
    buckets = (
        members.withColumn("bundle", bucket_id)
        .repartition(n_tasks, "bundle")
        .groupBy("bundle")
    )
    return buckets.applyInArrow(
        join_bucket, "node bigint, parent bigint, n_links bigint"
    )


def _join_cliques(members: DataFrame) -> DataFrame:
    totals = members.groupBy("cell").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("all_copies")
    )
    return members.join(prepare_for_skew_join(totals), "cell").selectExpr(
        "node", "parent", "all_copies - copies AS n_links"
    )
