"""Spatial partitioning of the hot cells in a distance join.

Hash-partitioned fragments each span their whole cell, so each must be joined with all the others.
This module instead splits both sides into compact *tiles* along a Hilbert curve. Most tile pairs
are then resolved from their bounding boxes alone, and points are replicated only to probe tiles
whose search radius boundary passes near them. With ``n`` points in a cell, each point is replicated
about ``sqrt(n)`` times rather than about ``n`` times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgrid.functions.curve import with_hilbert_index
from trailgrid.functions.geometry import (
    bounding_rect,
    point,
    rect_from_columns,
    rect_from_point,
    min_squared_distance,
    max_squared_distance,
)
from trailgrid.operators import skew
from trailgrid.operators.grid import (
    GRID_KEY,
    NARROW_CELL_RADII,
    explode_to_grid_cells,
    assign_grid_cell,
)
from trailgrid.operators.skew import BalancedJoin, balanced_join, plan_join
from trailgrid.sources.scratch import materialize

_CURVE_BITS = 16
# Smaller point tiles approximate the boundary of the search radius more closely.
_POINT_TILES_PER_PROBE_TILE = 4
_TILE = [GRID_KEY, "tile"]
_HOME = ["home_cell", "home_tile"]


def plan_tiled_radius_join(
    probes: DataFrame,
    points: DataFrame,
    radii: Sequence[float],
    on: Sequence[str] = (),
    group_by: Sequence[str] = (),
    agg_fn: Callable[[str], Column] = F.sum,
    max_columns: Sequence[str] = (),
) -> BalancedJoin:
    """Plan a join for aggregating point ``weight`` per probe within each of the ascending radii.

    A point tile that does not straddle any probe's radius boundary is pre-aggregated to one point
    per ``group_by`` group, using ``agg_fn`` for ``weight`` and the maximum for ``max_columns``.
    """
    left, right = _assign_tiles(probes, points, radii[-1], on)
    tile_pairs = materialize(_build_tile_pairs(left, right, radii[-1], on))
    crosses_boundary = reduce(
        or_, ((F.col("gap") <= r * r) & (F.col("span") > r * r) for r in radii)
    )
    keys = [*_TILE, *on]
    tile_aggregates = right.groupBy(*keys, *group_by).agg(
        F.min("x").alias("x"),
        F.min("y").alias("y"),
        agg_fn("weight").alias("weight"),
        *(F.max(name).alias(name) for name in max_columns),
    )
    candidates = right.join(tile_pairs.filter(crosses_boundary), keys).filter(
        _squared_distance_to_probe_tile() <= radii[-1] ** 2
    )
    candidates = candidates.unionByName(
        tile_aggregates.join(tile_pairs.filter(~crosses_boundary), keys)
    )
    return plan_join(left, candidates.select(*_HOME, *points.columns), [*_HOME, *on])


def plan_nearest_other_join(
    probes: DataFrame, points: DataFrame, radius: float, owner_column: str
) -> BalancedJoin:
    """Plan a join that matches each probe to its nearest point with a different ``owner_column``.

    A point tile containing such a point for every probe in a probe tile gives an upper bound on
    the distance, and all tiles beyond that bound are pruned.
    """
    left, right = _assign_tiles(probes, points, radius, ())
    min_owner = F.col("content.low")
    max_owner = F.col("content.high")
    covers_all_probes = (
        (min_owner != max_owner)
        | (min_owner < F.col("home.low"))
        | (min_owner > F.col("home.high"))
    )
    upper_bound = F.min(F.when(covers_all_probes, F.col("span"))).over(
        Window.partitionBy(*_HOME)
    )
    tile_pairs = materialize(
        _build_tile_pairs(
            left,
            right,
            radius,
            (),
            F.min(owner_column).alias("low"),
            F.max(owner_column).alias("high"),
        )
        .withColumn("bound", F.least(upper_bound, F.lit(radius * radius)))
        .filter(F.col("gap") <= F.col("bound"))
        .filter(
            F.least(min_owner, F.col("home.low"))
            != F.greatest(max_owner, F.col("home.high"))
        )
    )
    candidates = right.join(tile_pairs, _TILE).filter(
        _squared_distance_to_probe_tile() <= F.col("bound")
    )
    return plan_join(left, candidates.select(*_HOME, *points.columns), _HOME)


def _assign_tiles(
    probes: DataFrame, points: DataFrame, radius: float, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    cell_size = NARROW_CELL_RADII * radius

    def add_tile_keys(
        df: DataFrame, rows_per_tile: int, key_columns: Sequence[str]
    ) -> DataFrame:
        gridded_df = assign_grid_cell(df, cell_size)
        indexed_df = with_hilbert_index(
            gridded_df, "on_curve", 2 * cell_size / 2**_CURVE_BITS, _CURVE_BITS
        )
        return materialize(
            indexed_df.orderBy(*on, GRID_KEY, "on_curve")
            .select(
                *df.columns,
                GRID_KEY,
                F.expr(f"monotonically_increasing_id() div {rows_per_tile}"),
            )
            .toDF(*df.columns, *key_columns)
        )

    probes_per_tile = skew.MAX_GROUP_ROWS // 2
    points_per_tile = probes_per_tile // _POINT_TILES_PER_PROBE_TILE
    return add_tile_keys(probes, probes_per_tile, _HOME), add_tile_keys(
        points, points_per_tile, _TILE
    )


def _build_tile_pairs(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    on: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the tile pairs within ``radius``, with their minimum and maximum squared distance.

    The structs ``home`` (probe tile) and ``content`` (point tile) hold each tile's bounding box
    and ``extra_aggs``.
    """
    tile_stats = F.struct(*bounding_rect(), *extra_aggs)
    probe_tiles = materialize(left.groupBy(*_HOME, *on).agg(tile_stats.alias("home")))
    point_tiles = materialize(
        right.groupBy(*_TILE, *on).agg(tile_stats.alias("content"))
    )
    probe_bounds = rect_from_columns("home.")
    point_bounds = rect_from_columns("content.")
    replicated_tiles = explode_to_grid_cells(
        probe_tiles, probe_bounds.grown(radius), NARROW_CELL_RADII * radius
    )
    return (
        balanced_join(replicated_tiles, point_tiles, [GRID_KEY, *on])
        .withColumns(
            {
                "gap": min_squared_distance(probe_bounds, point_bounds),
                "span": max_squared_distance(probe_bounds, point_bounds),
            }
        )
        .filter(F.col("gap") <= radius * radius)
    )


def _squared_distance_to_probe_tile() -> Column:
    return min_squared_distance(rect_from_point(point()), rect_from_columns("home."))
