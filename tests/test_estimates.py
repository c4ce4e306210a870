"""Tests that approximate, sampling and ML queries stay within their error bounds."""

from __future__ import annotations

import logging
import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np

from tarnhouse.operators.profiling import sample_by_key
from tarnhouse.queries import catalog, documents, research, web
from tarnhouse.subjects import offers
from tests.support.compare import assert_same_rows
from tests.support.fixtures import get_data_folder
from tests.support.models import web as web_models
from tests.support.models.common import max_per_key, grouped


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    projects = tables.rows("research")
    by_period = grouped(
        projects, lambda p: str(p.started_on.year) if p.started_on else "unknown"
    ) | {"all": projects}
    estimates = research.approx_distinct_firms(spark, tables.folder).collect()
    assert sorted(row.period for row in estimates) == sorted(by_period)
    for row in estimates:
        assert row.n_rows == len(by_period[row.period])
        for estimate, column in (
            (row.approx_firms, "firm_id"),
            (row.approx_titles, "title"),
        ):
            exact_count = len(
                {getattr(project, column) for project in by_period[row.period]} - {None}
            )
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_approx_size_quantiles_are_within_rank_tolerance(spark, tables):
    def get_zone_and_extension(obj):
        name = obj.object_key.split("/")[-1]
        return obj.zone_name, name.split(".")[-1].lower() if "." in name[1:] else None

    groups = grouped(tables.rows("lake_objects"), get_zone_and_extension)
    estimates = catalog.approx_object_size_quantiles(spark, tables.folder).collect()
    assert Counter(tuple(row[:2]) for row in estimates) == Counter(groups.keys())
    for row in estimates:
        sizes = sorted(obj.size_bytes for obj in groups[row.zone_name, row.extension])
        assert (row.n_objects, row.max_bytes) == (len(sizes), sizes[-1])
        assert row.p50_bytes <= row.p90_bytes <= row.p99_bytes
        for quantile, size in (
            (0.5, row.p50_bytes),
            (0.9, row.p90_bytes),
            (0.99, row.p99_bytes),
        ):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert any(
                abs(rank - quantile * len(sizes)) <= 0.005 * len(sizes) + 1
                for rank in ranks
            )


def test_sample_includes_about_ten_percent_of_each_subset(spark, tables):
    projects = sorted(tables.rows("research"), key=lambda project: project.research_id)
    sample = research.sample_gold_table(spark, tables.folder).collect()
    ids = {row.research_id for row in sample}
    assert_same_rows(
        sample,
        [
            (p.research_id, p.firm_id, p.stage, p.spend)
            for p in projects
            if p.research_id in ids
        ],
    )
    top_firm_projects = max(
        grouped(projects, lambda p: p.firm_id).values(), key=len, default=[]
    )
    for subset in (
        projects,
        projects[: len(projects) // 2],
        top_firm_projects,
        *grouped(projects, lambda p: p.stage).values(),
    ):
        n_sampled = sum(project.research_id in ids for project in subset)
        assert abs(n_sampled - 0.1 * len(subset)) <= 1.5 * math.sqrt(len(subset)) + 1


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def collect_sample(df, seed):
        return set(sample_by_key(df, ["id"], 0.1, seed).collect())

    df = spark.range(2000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5), 1)
        != collect_sample(df, 2)
    )


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_palette_clustering_converges_and_is_no_worse_than_octant_baseline(
    spark, tables
):
    _, colors = tables.sql(
        "SELECT oid, hex_value[2:] FROM colors WHERE regexp_full_match(hex_value, '#([0-9a-fA-F]{3}){1,2}')"
    )
    rows = documents.cluster_color_palette(spark, tables.folder).collect()
    channels = [
        (oid, *bytes.fromhex(text if len(text) == 6 else "".join(2 * d for d in text)))
        for oid, text in colors
    ]
    assert_same_rows([row[:4] for row in rows], channels)
    if not rows:
        return

    points = np.array([row[1:4] for row in rows])
    clusters = np.array([row.cluster_no for row in rows])
    assigned_centroids = np.array([row[5:] for row in rows])
    assert set(clusters) == set(range(min(8, len(np.unique(points, axis=0)))))
    for cluster in set(clusters):
        [centroid] = np.unique(assigned_centroids[clusters == cluster], axis=0)
        assert math.dist(centroid, points[clusters == cluster].mean(axis=0)) <= 2.0
        assert (
            ((points - assigned_centroids) ** 2).sum(axis=1)
            <= ((points - centroid) ** 2).sum(axis=1) + 1e-9
        ).all()
    assert ((points - assigned_centroids) ** 2).sum() <= squared_error(
        points, (points > 127) @ [4, 2, 1]
    ) + 1e-6


def test_classifier_predicts_a_training_category_for_every_offer_from_title_only(
    spark, tables
):
    latest = max_per_key(
        web_models.offers(tables), lambda offer: offer.id, web_models.precedence
    )
    rows = web.classify_offer_category(spark, tables.folder).collect()
    expected_splits = [
        (
            o.id,
            o.category,
            "unlabelled" if o.category is None else "train" if o.id % 5 else "test",
        )
        for o in latest
    ]
    assert_same_rows([row[:3] for row in rows], expected_splits)
    predictions = {row.offer_id: row.predicted for row in rows}
    assert set(predictions.values()) <= {
        row.category for row in rows if row.split == "train"
    }
    for title_group in grouped(latest, lambda offer: offer.title).values():
        assert len({predictions[offer.id] for offer in title_group}) == 1


def test_classifier_holdout_accuracy_is_at_least_75_percent(spark, caplog):
    with caplog.at_level(logging.INFO, logger=web.__name__):
        metrics = offers.compute_holdout_accuracy(
            web.classify_offer_category(spark, get_data_folder("sf0.01"))
        ).first()
    assert metrics.n_test > 50
    assert metrics.accuracy >= 0.75
    assert str(metrics.accuracy) in caplog.text
