"""Weighted k-means initialized from a given grouping.

MLlib initializes centroids randomly and may leave clusters empty. Initializing from the means of a known grouping
makes the result deterministic and never worse than that grouping. Empty clusters are reseeded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, ...]


def fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    weight_col: str,
    initial_groups: Column,
    k: int,
    tolerance: float,
) -> list[Centroid]:
    """Fit `k` centroids, or one per point if there are fewer points, each within `tolerance` of its cluster's mean.

    `points` must be distinct and materialized, and `initial_groups` must have at most `k` distinct values.
    Each iteration is one aggregation that returns a row per cluster.
    """
    means = [
        F.expr(f"sum({name} * {weight_col}) / sum({weight_col}) AS {name}")
        for name in features
    ]

    def collect_centroids(df: DataFrame) -> list[Centroid]:
        return [tuple(float(row[name]) for name in features) for row in df.collect()]

    centroids = sorted(collect_centroids(points.groupBy(initial_groups).agg(*means)))
    while centroids:
        assigned = with_nearest_centroid(points, features, centroids)
        clusters = sorted(
            assigned.groupBy("cluster_no")
            .agg(*means, F.max("distance").alias("reach"))
            .collect()
        )
        updated = [
            tuple(float(cluster[name]) for name in features) for cluster in clusters
        ]
        if len(updated) < k and any(cluster.reach > 0 for cluster in clusters):
            outliers = with_nearest_centroid(points, features, updated).where(
                "distance > 0"
            )
            updated += collect_centroids(
                outliers.orderBy(F.desc("distance"), *features).limit(k - len(updated))
            )
        elif (
            len(updated) == len(centroids)
            and max(map(math.dist, centroids, updated)) <= tolerance
        ):
            break
        centroids = updated
    return centroids


def with_nearest_centroid(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the nearest centroid as a `centre` array, its `cluster_no` and squared `distance`. Ties go to the first."""

    def squared_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(features, centroid)
        )

    distances_sql = f"CAST(array({', '.join(map(squared_distance_sql, centroids))}) AS array<double>)"
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    return points.selectExpr(
        "*",
        f"{distances_sql} AS _distances",
        "array_min(_distances) AS distance",
        "int(array_position(_distances, distance) - 1) AS cluster_no",
        f"get(CAST(array({centroids_sql}) AS array<array<double>>), cluster_no) AS centre",
    ).drop("_distances")
