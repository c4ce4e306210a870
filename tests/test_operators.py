"""Test skew-aware operators against brute-force reference implementations on data with a hot key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby
from unittest.mock import Mock

import pytest

from tarnhouse.operators import graph, hierarchy, ordered
from tarnhouse.operators.comparison import compare_copy
from tests.support.compare import assert_same_rows
from tests.support.models.common import grouped


def make_skewed_rows(n_rows: int, seed: int) -> list[tuple]:
    """Generate rows with a skewed key, a unique timestamp and a value that changes occasionally."""
    rng, value, rows = random.Random(seed), None, []
    for offset_us in sorted(rng.sample(range(2 * n_rows), n_rows)):
        value = rng.choice([None, 1, 2]) if rng.random() < 0.05 else value
        key = rng.choice(["hot", "hot", "hot", "cold", "", None])
        rows.append(
            (key, datetime(2024, 1, 1) + timedelta(microseconds=offset_us), value)
        )
    return rows


def test_range_buckets_preserve_sort_order_and_split_hot_key(spark):
    df = spark.range(20_000).selectExpr("IF(id % 3 = 0, 7, id) AS key", "id")
    buckets = [
        row.slice
        for row in ordered.with_range_buckets(df, ["key", "id"], 64)
        .orderBy("key", "id")
        .collect()
    ]
    assert buckets == sorted(buckets)
    assert max(len(list(group)) for _, group in groupby(buckets)) < len(buckets) / 10


def test_keys_spanning_buckets_are_flagged_at_max_bucket_count(spark):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, NULL, id DIV 4) AS key", "id")
    bucketed_df = ordered.with_range_buckets(
        df, ["key", "id"], ordered.MAX_RANGE_BUCKETS
    )
    flagged_ids = {
        row.id for row in bucketed_df.where("is_cut AND slice >= 0").collect()
    }
    groups = grouped(bucketed_df.collect(), lambda row: row.key).values()
    split_ids = {
        row.id
        for group in groups
        if len({row.slice for row in group}) > 1
        for row in group
    }
    assert (
        split_ids <= flagged_ids
        and 20_000 < len(split_ids)
        and len(flagged_ids) < 50_000
    )


@pytest.mark.parametrize("n_slices", [1, 7, 300])
def test_consecutive_runs_are_merged_across_buckets(spark, n_slices):
    rows, expected = make_skewed_rows(400, seed=1), []
    for key, group in grouped(rows, lambda row: row[0]).items():
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        starts = [run[0][1] for run in runs]
        expected += [
            (key, run[0][2], len(run), *times)
            for run, *times in zip(runs, starts, [*starts[1:], None])
        ]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, value int")
    runs_df = ordered.find_consecutive_runs(df, ["key"], ["at"], ["value"], n_slices)
    assert_same_rows(
        runs_df.select("key", "value", "length", "start.at", "next_start.at"), expected
    )


@pytest.mark.parametrize("n_slices", [1, 40])
def test_asof_join_finds_latest_row_across_buckets(spark, n_slices):
    left = make_skewed_rows(300, seed=2) * 2 + [
        ("hot", None, 0),
        ("alone", datetime(2025, 1, 1), 0),
    ]
    right = [
        (key, ts, number)
        for number, (key, ts, _) in enumerate(make_skewed_rows(300, seed=2)[20::25])
    ]

    def find_latest_match(key, ts):
        matches = (
            row
            for row in right
            if key is not None and ts is not None and row[0] == key and row[1] <= ts
        )
        return max((row[2] for row in matches), default=None)

    joined_df = ordered.asof_join(
        spark.createDataFrame(left, "key string, at timestamp_ntz, value int"),
        spark.createDataFrame(right, "key string, at timestamp_ntz, number int"),
        ["key"],
        "at",
        n_slices,
    )
    assert_same_rows(joined_df, [(*row, find_latest_match(*row[:2])) for row in left])


def test_deep_hierarchy_with_a_hub_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: node - 1 if node else None for node in range(70)} | dict.fromkeys(
        range(70, 140), 35
    )
    parents |= {node: rng.randrange(140, 200) for node in range(140, 200)}

    def get_ancestors(node) -> list[int]:
        path, current = [], parents[node]
        while current is not None and current != node and current not in path:
            path.append(current)
            current = parents[current]
        return path

    ancestors = {node: get_ancestors(node) for node in parents}
    descendants = {
        node: [other for other in parents if node in ancestors[other]]
        for node in parents
    }
    df = spark.createDataFrame(
        [(*pair, pair[0]) for pair in parents.items()],
        "node long, parent long, amount long",
    )
    totals = [
        (
            node,
            len(ancestors[node]),
            len(descendants[node]),
            node + sum(descendants[node]),
        )
        for node in parents
    ]
    assert_same_rows(hierarchy.roll_up(df, ["amount"]), totals)
    roots = [
        (node, 0, len(ancestors[node])) if node < 140 else (node, None, None)
        for node in parents
    ]
    assert_same_rows(hierarchy.find_roots(df), roots)


def test_find_roots_resolves_chain_of_100k_nodes(spark):
    roots_df = hierarchy.find_roots(
        spark.range(100_000).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert roots_df.where("top = 0 AND hops = node").count() == 100_000


def reference_bfs(edges, start_nodes):
    depths = dict.fromkeys(start_nodes, 0)
    for node in (queue := list(depths)):
        for target in {
            target for source, target in edges if source == node
        } - depths.keys():
            depths[target] = depths[node] + 1
            queue.append(target)
    return depths


@pytest.mark.parametrize("hops_per_pass", [2, 5])
def test_hop_distances_match_reference_bfs(spark, hops_per_pass):
    rng = random.Random(4)
    edges = {
        (rng.randrange(80), rng.choice([3, rng.randrange(80), rng.randrange(80)]))
        for _ in range(260)
    }
    starts = spark.createDataFrame([(0,), (1,), (999,)], "node long")
    df = graph.compute_hop_distances(
        spark.createDataFrame(edges, "source long, target long"), starts, hops_per_pass
    )
    assert_same_rows(df, reference_bfs(edges, [0, 1, 999]).items())


def test_long_chain_converges_to_shortest_paths_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(graph, "_hop", Mock(wraps=graph._hop))
    extra_edges_df = spark.sql(
        "VALUES (2000L, 1500L), (20L, -1L), (-1L, 1000L), (-5L, -6L), (-6L, -5L)"
    )
    edges_df = (
        spark.range(2_000, numPartitions=2)
        .selectExpr("id AS source", "id + 1 AS target")
        .union(extra_edges_df)
    )
    distances_df = graph.compute_hop_distances(
        edges_df, spark.sql("SELECT 0L AS node"), hops_per_pass=5
    )
    assert_same_rows(
        distances_df,
        [
            (-1, 21),
            *((node, node if node < 1_000 else node - 978) for node in range(2_001)),
        ],
    )
    assert graph._hop.call_count <= 15


def test_bidirectional_chain_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(graph, "_hop", Mock(wraps=graph._hop))
    forward_edges = {(node, node + 1) for node in range(1_000)} | {(100, 700)}
    edges = forward_edges | {(target, source) for source, target in forward_edges}
    edges_df = spark.createDataFrame(edges, "source long, target long")
    distances_df = graph.compute_hop_distances(
        edges_df, spark.sql("SELECT 0L AS node"), hops_per_pass=5
    )
    assert_same_rows(distances_df, reference_bfs(edges, [0]).items())
    assert graph._hop.call_count <= 15


def test_salting_spreads_hub_edges_across_tasks(spark):
    edges_df = spark.range(1, 45_000).selectExpr(
        "IF(id < 15000, 0, id - 14999) AS source", "id AS target"
    )
    sizes_df = (
        graph.salt_hub_edges(edges_df, graph.find_hubs(edges_df, 45_000))
        .groupBy("source", "lane")
        .count()
    )
    assert sizes_df.selectExpr("max(count)").first()[0] < 15_000 / 6
    distances_df = graph.compute_hop_distances(
        edges_df, spark.sql("SELECT 0L AS node"), hops_per_pass=5
    )
    assert_same_rows(
        distances_df.groupBy("depth").count(),
        [(0, 1), (1, 14_999), (2, 14_999), (3, 14_999), (4, 2)],
    )


def test_compare_copy_counts_preserved_lost_changed_and_unmatched_values(spark):
    source_df = spark.createDataFrame(
        [(1, "7"), (2, "007"), (3, "x"), (4, None), (5, None), (6, "6")],
        "id long, code string",
    )
    copy_df = spark.createDataFrame(
        [(1, 7), (2, 7), (3, None), (4, None), (5, 0), (9, 9)], "id int, code int"
    )
    expected = [
        ("id", "bigint", "int", 5, 0, 0, 2),
        ("code", "string", "int", 2, 1, 2, 2),
    ]
    assert_same_rows(compare_copy(source_df, copy_df, "id"), expected)
