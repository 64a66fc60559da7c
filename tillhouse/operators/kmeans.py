"""Weighted 2D k-means. MLlib's implementation accepts neither initial centroids nor a tie-breaking rule."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class Cluster(NamedTuple):
    """A centroid with the count and total weight of the points assigned to it in the last iteration."""

    x: float
    y: float
    points: int = 0
    weight: int = 0


def weighted_kmeans(
    points: DataFrame, initial_centroids: Sequence[tuple[float, float]], iterations: int
) -> list[Cluster]:
    """Cluster `points` (`x`, `y`, `weight`) for a fixed number of iterations, each a single aggregation by centroid.

    Points are assigned to the nearest centroid, with ties going to the lowest index. Empty clusters keep their centroid.
    """
    clusters = [Cluster(x, y) for x, y in initial_centroids]
    agg_exprs = [
        "sum(x * weight) / sum(weight)",
        "sum(y * weight) / sum(weight)",
        "count(1)",
        "sum(weight)",
    ]
    for _ in range(iterations if clusters else 0):
        offsets = [
            (f"(x - double('{x}'))", f"(y - double('{y}'))") for x, y, *_ in clusters
        ]
        distances = ", ".join(f"{dx} * {dx} + {dy} * {dy}" for dx, dy in offsets)
        with_distances = points.selectExpr("*", f"array({distances}) AS distances")
        nearest_index = expr("array_position(distances, array_min(distances)) - 1")
        centroids = with_distances.groupBy(nearest_index).agg(*map(expr, agg_exprs))
        updated = {index: Cluster(*cluster) for index, *cluster in centroids.collect()}
        clusters = [
            updated.get(index, Cluster(cluster.x, cluster.y))
            for index, cluster in enumerate(clusters)
        ]
    return clusters
