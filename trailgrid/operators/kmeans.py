"""Weighted 2D k-means with grid initialization.

Lloyd's algorithm never increases the cost, so the result is at least as good as the initial grid.
MLlib's k-means does not accept initial centroids and offers no such guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trailgrid.functions.geometry import Point, point, squared_distance
from trailgrid.model import Box
from trailgrid.session import create_local_dataframe
from trailgrid.sources.scratch import materialize

Centroid = tuple[float, float]


def grid_kmeans(
    positions: DataFrame, box: Box, side: int, tolerance: float = 0.005
) -> DataFrame:
    """Fit ``side * side`` centroids, or one per position if there are fewer positions.

    ``positions`` has distinct ``x, y`` in ``box`` with a ``weight``. Fitting stops when another
    iteration would reduce the sum of squared distances by at most the fraction ``tolerance``. The
    result is ``centre_no, x, y, n``, numbered from 1 in order of x and y, where ``n`` is the total
    weight assigned to each centroid.
    """
    positions = materialize(positions)
    k = min(side * side, positions.count())

    def grid_index(value: Column, origin: float, extent: float) -> Column:
        return F.least(
            F.floor((value - origin) / (extent or 1.0) * side), F.lit(side - 1)
        )

    position = point()
    x_index = grid_index(position.x, box.min_x, box.width)
    initial_cluster = x_index * side + grid_index(position.y, box.min_y, box.height)
    clusters = _summarize_clusters(
        positions.withColumns({"cluster": initial_cluster, "squared": F.lit(0.0)})
    )
    while True:
        centroids = _fill_missing_centroids(
            [(cluster.x, cluster.y) for cluster in clusters], positions, k
        )
        clusters = (
            _summarize_clusters(_assign_clusters(positions, centroids))
            if centroids
            else []
        )
        cost_reduction = sum(
            c.n
            * (
                (c.x - centroids[c.cluster][0]) ** 2
                + (c.y - centroids[c.cluster][1]) ** 2
            )
            for c in clusters
        )
        if len(clusters) == k and cost_reduction <= tolerance * sum(
            c.cost for c in clusters
        ):
            rows = sorted((c.cluster + 1, *centroids[c.cluster], c.n) for c in clusters)
            schema = "centre_no int, x double, y double, n bigint"
            return create_local_dataframe(positions.sparkSession, rows, schema)


def _assign_clusters(positions: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the nearest ``cluster`` and its ``squared`` distance; ties go to the lowest index."""
    xs, ys = (F.lit(list(axis)) for axis in zip(*centroids))
    squared_distances = F.zip_with(
        xs, ys, lambda x, y: squared_distance(point(), Point(x, y))
    )
    return (
        positions.withColumn("to_each", squared_distances)
        .withColumn("squared", F.array_min("to_each"))
        .withColumn("cluster", F.array_position("to_each", F.col("squared")) - 1)
    )


def _summarize_clusters(assigned_df: DataFrame) -> list[Row]:
    """Collect the total weight, cost and weighted mean position of each non-empty cluster."""
    weight = F.col("weight")

    def weighted_mean(axis: str) -> Column:
        # Clamp so that the mean of a single position is exactly that position despite rounding.
        mean = F.sum(F.col(axis) * weight) / F.sum(weight)
        return F.greatest(F.min(axis), F.least(F.max(axis), mean)).alias(axis)

    cost = F.sum(F.col("squared") * weight).alias("cost")
    stats_df = assigned_df.groupBy("cluster").agg(
        F.sum(weight).alias("n"), cost, weighted_mean("x"), weighted_mean("y")
    )
    return stats_df.collect()


def _fill_missing_centroids(
    centroids: list[Centroid], positions: DataFrame, k: int
) -> list[Centroid]:
    """Add a centroid at the current highest-cost position until there are ``k`` centroids."""
    while len(centroids) < k:
        cost = F.col("squared") * F.col("weight")
        max_cost_row = (
            _assign_clusters(positions, centroids)
            .orderBy(cost.desc(), "x", "y")
            .first()
        )
        centroids = [*centroids, (max_cost_row.x, max_cost_row.y)]
    return sorted(centroids)
