"""Batch spatial range queries: join points to a table of boxes, circles or polygons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgrid.functions.curve import with_hilbert_index
from trailgrid.functions.geometry import (
    Point,
    Rect,
    bounding_rect,
    is_finite,
    point,
    rect_from_columns,
    rect_from_point,
    rect_from_corners,
    side_of_line,
    within_distance,
)
from trailgrid.model import FIX_ORDER, TRAJECTORY_KEYS
from trailgrid.operators.cleaning import filter_finite_coordinates
from trailgrid.operators.grid import GRID_KEY, explode_to_grid_cells, assign_grid_cell
from trailgrid.operators.packs import PACK_KEYS, BitmaskIndex, count_distinct_labels
from trailgrid.operators.skew import lookup_join, plan_join
from trailgrid.sources.scratch import materialize

_MIN_CELL_SIZE = 1000.0
# Cell size ratio between consecutive grid levels, and the maximum side of a shape in cells.
_GRID_SCALE_FACTOR = 8
_FIXES_PER_LEG = 64
# The Hilbert curve used to cluster nearby searches wraps around after this many metres.
_CURVE_METRES, _CURVE_BITS = 2.0**27, 20
_GRID_JOIN_KEYS = (GRID_KEY, "grid_level")


def count_traffic_per_search(searches: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add ``n_fixes``, ``n_trajectories`` and ``n_objects`` to searches with at least one match.

    A search is a distinct row with a bounding box (``min_x`` to ``max_y``) and a time range
    ``[from_ts, to_ts)``, where null means unbounded. Searches with inverted or non-finite bounds
    match nothing. Nearby searches share one bitmask per trajectory, which avoids a row per search
    and trajectory.
    """
    bbox = rect_from_columns()
    has_ordered_bounds = (bbox.min_x <= bbox.max_x) & (bbox.min_y <= bbox.max_y)
    valid_searches = searches.filter(
        has_ordered_bounds & F.forall(F.array(*bbox), is_finite)
    )
    curve_coords = {axis: F.col(f"min_{axis}") % _CURVE_METRES for axis in "xy"}
    keyed_searches = valid_searches.withColumns(
        {**curve_coords, GRID_KEY: _grid_level(bbox)}
    )
    keyed_searches = with_hilbert_index(
        keyed_searches, "on_curve", _CURVE_METRES / 2**_CURVE_BITS, _CURVE_BITS
    )
    search_index = BitmaskIndex(keyed_searches.drop("x", "y"))

    trajectory_grouping = [*PACK_KEYS, *TRAJECTORY_KEYS]
    search_grouping = [*PACK_KEYS, "bit"]
    aggregated = materialize(
        _match_searches(search_index.slots, fixes)
        .withColumn("mask", F.col("bit"))
        .groupingSets(
            [trajectory_grouping, search_grouping], *trajectory_grouping, "bit"
        )
        .agg(F.bit_or("mask").alias("mask"), F.sum("member.n").alias("n_fixes"))
    )
    trajectory_masks = aggregated.filter(F.col("bit").isNull())
    return search_index.totals(
        aggregated.filter(F.col("bit").isNotNull()).select(
            *PACK_KEYS, "mask", "n_fixes"
        ),
        trajectory_masks.groupBy(*PACK_KEYS, "mask").agg(
            F.count("*").alias("n_trajectories")
        ),
        count_distinct_labels(trajectory_masks, ["oid"], "n_objects"),
    )


def _match_searches(searches: DataFrame, fixes: DataFrame) -> DataFrame:
    """Join searches to trajectories; each ``member`` struct represents ``n`` matching fixes.

    Each trajectory's fixes are batched into legs before the join. Only legs that partially overlap
    a search are exploded, so a city-wide search does not have to check every fix.
    """
    join = plan_join(
        *_assign_multilevel_cells(searches, rect_from_columns(), fixes), _GRID_JOIN_KEYS
    )
    time_window = Window.partitionBy(*join.keys, *TRAJECTORY_KEYS).orderBy(
        "ts", "x", "y"
    )
    all_timestamped = F.count("ts") == F.count("*")
    leg_summary = F.struct(
        *(F.min(name).alias(name) for name in FIX_ORDER), F.count("*").alias("n")
    )
    legs = (
        join.partitioned(join.right)
        .withColumn("leg", F.floor(F.row_number().over(time_window) / _FIXES_PER_LEG))
        .groupBy(*join.keys, *TRAJECTORY_KEYS, "leg")
        .agg(
            F.struct(*bounding_rect()).alias("extent"),
            F.when(all_timestamped, F.min("ts")).alias("first_ts"),
            F.when(all_timestamped, F.max("ts")).alias("last_ts"),
            F.collect_list(
                F.struct(*FIX_ORDER, F.lit(1).cast("long").alias("n"))
            ).alias("members"),
            F.array(leg_summary).alias("stand_in"),
        )
    )

    def in_time_range(first_col: str, last_col: str) -> Column:
        start, end = F.col("from_ts"), F.col("to_ts")
        return (start.isNull() | (start <= F.col(first_col))) & (
            end.isNull() | (F.col(last_col) < end)
        )

    may_overlap = F.coalesce(in_time_range("last_ts", "first_ts"), F.lit(True))
    is_contained = rect_from_columns().holds(
        rect_from_columns("extent.")
    ) & in_time_range("first_ts", "last_ts")
    members = F.when(is_contained, F.col("stand_in")).otherwise(F.col("members"))
    return (
        legs.join(join.partitioned(join.left).hint("merge"), join.keys)
        .filter(rect_from_columns().meets(rect_from_columns("extent.")) & may_overlap)
        .withColumn("member", F.explode(members))
        .filter(
            rect_from_columns().holds(rect_from_point(point("member.")))
            & in_time_range("member.ts", "member.ts")
        )
    )


def join_points_to_circles(
    circles: DataFrame, points: DataFrame, circle_id: str
) -> DataFrame:
    """Join points with finite coordinates to the circles (``x, y, radius``) that contain them.

    The result has the point columns, ``circle_id`` and the struct ``circle``. Circles with a
    non-finite centre, or a negative or non-finite radius, match nothing.
    """
    valid_circles = filter_finite_coordinates(circles).filter(
        is_finite(F.col("radius")) & (F.col("radius") >= 0)
    )
    shapes = valid_circles.select(
        circle_id, F.struct("x", "y", "radius").alias("circle")
    )
    centre = point("circle.")
    radius = F.col("circle.radius")
    circle_cells, point_cells = _assign_multilevel_cells(
        shapes, rect_from_point(centre).grown(radius), points
    )
    return (
        lookup_join(point_cells, circle_cells, _GRID_JOIN_KEYS)
        .filter(within_distance(point(), centre, radius))
        .select(*points.columns, circle_id, "circle")
    )


def join_points_to_polygons(
    polygons: DataFrame, points: DataFrame, polygon_id: str
) -> DataFrame:
    """Join points with finite coordinates to the ``polygon_id`` of each ``ring`` containing them.

    Containment uses the even-odd rule and includes the boundary. Each ring's edges are bucketed
    into horizontal bands, so a point is tested only against the edges in its band. Rings with fewer
    than three vertices, or with a non-finite vertex, match nothing.
    """
    ring = F.col("ring")
    xs, ys = ring.getField("x"), ring.getField("y")
    is_valid = (F.size(ring) >= 3) & F.forall(
        ring, lambda v: is_finite(v.x) & is_finite(v.y)
    )
    valid_polygons = polygons.filter(is_valid).select(
        polygon_id,
        ring,
        F.array_min(xs).alias("min_x"),
        F.array_max(xs).alias("max_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(ys).alias("max_y"),
        F.size(ring).alias("n_bands"),
    )

    def band_index(y: Column) -> Column:
        band_height = F.greatest(
            (F.col("max_y") - F.col("min_y")) / F.col("n_bands"), F.lit(1.0)
        )
        return F.floor((y - F.col("min_y")) / band_height)

    def build_edge(vertex: Column, index: Column) -> Column:
        return F.struct(
            vertex.alias("a"), F.get(ring, (index + 1) % F.size(ring)).alias("b")
        )

    edges_by_band = (
        valid_polygons.withColumn("edge", F.explode(F.transform(ring, build_edge)))
        .withColumn(
            "band",
            F.explode(
                F.sequence(band_index(F.col("edge.a.y")), band_index(F.col("edge.b.y")))
            ),
        )
        .groupBy(polygon_id, "band")
        .agg(F.collect_list("edge").alias("edges"))
    )
    polygon_cells, point_cells = _assign_multilevel_cells(
        valid_polygons.drop("ring"), rect_from_columns(), points
    )
    return (
        lookup_join(point_cells, polygon_cells, _GRID_JOIN_KEYS)
        .filter(rect_from_columns().holds(rect_from_point(point())))
        .withColumn("band", band_index(F.col("y")))
        .join(edges_by_band, [polygon_id, "band"])
        .filter(
            F.exists("edges", _is_on_edge)
            | (F.size(F.filter("edges", _crosses_ray)) % 2 == 1)
        )
        .select(*points.columns, polygon_id)
    )


def _is_on_edge(edge: Column) -> Column:
    a = Point(edge.a.x, edge.a.y)
    b = Point(edge.b.x, edge.b.y)
    return rect_from_corners(a, b).holds(rect_from_point(point())) & (
        side_of_line(point(), a, b) == 0
    )


def _crosses_ray(edge: Column) -> Column:
    """Return whether the edge crosses the ray cast from the row's position towards positive x."""
    a = Point(edge.a.x, edge.a.y)
    b = Point(edge.b.x, edge.b.y)
    origin = point()
    return ((a.y > origin.y) != (b.y > origin.y)) & (
        (side_of_line(origin, a, b) > 0) == (b.y > a.y)
    )


def _assign_multilevel_cells(
    shapes: DataFrame, bbox: Rect, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode shapes to cells at a grid level based on size, and replicate points to those levels.

    A shape covers at most 9 by 9 cells, regardless of its extent.
    """
    shapes = shapes.withColumn("grid_level", _grid_level(bbox))
    levels = [
        row.grid_level for row in shapes.select("grid_level").distinct().collect()
    ]
    points = points.withColumn(
        "grid_level", F.explode(F.lit(levels).cast("array<bigint>"))
    )
    cell_size = F.pow(F.lit(_GRID_SCALE_FACTOR), "grid_level") * _MIN_CELL_SIZE
    return explode_to_grid_cells(shapes, bbox, cell_size), assign_grid_cell(
        points, cell_size
    )


def _grid_level(bbox: Rect) -> Column:
    half_side = F.greatest(
        bbox.max_x / 2 - bbox.min_x / 2, bbox.max_y / 2 - bbox.min_y / 2
    )
    return F.floor(
        F.log(
            float(_GRID_SCALE_FACTOR),
            F.greatest(half_side / (_MIN_CELL_SIZE / 2), F.lit(1.0)),
        )
    )
