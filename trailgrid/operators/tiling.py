"""Balanced spatial tiling by sort-tile packing (Leutenegger et al., 1997), without a sort.

Quantiles of x split the plane into slabs, and quantiles of y split each slab into tiles with
similar row counts. The outer tiles are unbounded, so every position maps to a tile, including
positions added after fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.functions.geometry import bounding_rect
from trailgrid.model import require_positive
from trailgrid.operators.cleaning import filter_finite_coordinates

# Allowed quantile error, as a fraction of the rows between two adjacent boundaries.
_QUANTILE_ERROR_PER_PART = 0.005


@dataclass(frozen=True)
class Tiling:
    """The x boundaries between slabs and the y boundaries between the tiles of each slab."""

    x_cuts: Sequence[float]
    y_cuts: Sequence[Sequence[float]]

    def tile_id(self) -> Column:
        """Return the tile ID of the row's position. Points on a boundary go to the lower tile."""
        slab_lookups, first_tile_id = [], 0
        for boundaries in self.y_cuts:
            tile_ids = [
                F.lit(first_tile_id + row) for row in range(len(boundaries) + 1)
            ]
            slab_lookups.append(_lookup_interval(F.col("y"), boundaries, tile_ids))
            first_tile_id += len(tile_ids)
        return _lookup_interval(F.col("x"), self.x_cuts, slab_lookups)

    def label(self, points: DataFrame) -> DataFrame:
        """Return the rows with finite coordinates, adding a ``tile_id`` column."""
        return filter_finite_coordinates(points).withColumn("tile_id", self.tile_id())


def fit_tiling(points: DataFrame, columns: int, rows: int) -> Tiling:
    """Compute boundaries for at most ``columns * rows`` tiles, in two passes over the points."""
    require_positive("columns", columns)
    require_positive("rows", rows)
    points = filter_finite_coordinates(points)
    [x_cuts] = _compute_quantile_boundaries(points.select("x"), columns)
    slab_ids = range(len(x_cuts) + 1)
    slab_id = _lookup_interval(F.col("x"), x_cuts, [F.lit(i) for i in slab_ids])
    y_per_slab = (F.when(slab_id == i, F.col("y")).alias(f"y_{i}") for i in slab_ids)
    return Tiling(
        x_cuts, _compute_quantile_boundaries(points.select(*y_per_slab), rows)
    )


def assign_tile_ids(points: DataFrame, columns: int = 8, rows: int = 8) -> DataFrame:
    """Fit a tiling to the rows with finite coordinates and return them with their ``tile_id``."""
    return fit_tiling(points, columns, rows).label(points)


def compute_tile_bounds(tiled_points: DataFrame) -> DataFrame:
    """Return the bounding rectangle and row count ``n`` of each non-empty tile."""
    return tiled_points.groupBy("tile_id").agg(
        *bounding_rect(), F.count("*").alias("n")
    )


def _compute_quantile_boundaries(df: DataFrame, num_buckets: int) -> list[list[float]]:
    """Return the boundaries that split each column's non-null values into equal-frequency buckets.

    ``approxQuantile`` merges the per-task sketches with a tree aggregation, whereas an aggregate
    function would send them all to a single task.
    """
    probabilities = [(bucket + 1) / num_buckets for bucket in range(num_buckets)]
    quantiles = df.approxQuantile(
        df.columns, probabilities, _QUANTILE_ERROR_PER_PART / num_buckets
    )
    return [boundaries[:-1] for boundaries in quantiles]


def _lookup_interval(
    value: Column, boundaries: Sequence[float], results: Sequence[Column]
) -> Column:
    """Build a binary search expression that returns the result for ``value``'s interval."""
    if not boundaries:
        return results[0]
    middle = len(boundaries) // 2
    below = _lookup_interval(value, boundaries[:middle], results[: middle + 1])
    above = _lookup_interval(value, boundaries[middle + 1 :], results[middle + 1 :])
    return F.when(value <= boundaries[middle], below).otherwise(above)
