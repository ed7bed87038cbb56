"""Spatial joins implemented as equi-joins on grid cells.

One side is assigned to the cell containing its position and the other is replicated to every cell
within range, so each nearby pair is matched in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.functions.geometry import (
    Point,
    Rect,
    cell_id,
    encode_cell_key,
    distance,
    is_near_segment,
    point,
    rect_from_point,
    rect_from_corners,
    within_distance,
)
from trailgrid.model import pad_radius, require_positive
from trailgrid.operators.cleaning import filter_finite_coordinates
from trailgrid.operators.skew import (
    BalancedJoin,
    JoinEstimate,
    balanced_join,
    estimate_joins,
    key_hash,
    lookup_join,
    plan_join,
)

# Join key column holding a row's cell. One bigint sorts and shuffles faster than two.
GRID_KEY = "grid"
# Cell widths as multiples of the radius. Left rows are replicated 4x and 1.6x, respectively.
NARROW_CELL_RADII, WIDE_CELL_RADII = 2, 8

# Most segments between consecutive fixes fit into a cell of this size.
_SEGMENT_CELL_SIZE = 500.0


def assign_grid_cell(
    df: DataFrame, cell_size: Column | float, prefix: str = ""
) -> DataFrame:
    """Add the grid cell of the position ``<prefix>x, <prefix>y``."""
    return df.withColumn(GRID_KEY, cell_id(cell_size, point(prefix)))


def assign_clique_cell(df: DataFrame, radius: float) -> DataFrame:
    """Add a grid cell with a diagonal below ``radius``, so all rows in a cell are neighbours."""
    return assign_grid_cell(df, 0.7 * radius)


def explode_to_grid_cells(
    df: DataFrame, bounds: Rect, cell_size: Column | float
) -> DataFrame:
    """Replicate each row to every grid cell that intersects its ``bounds``.

    The y range of ``bounds`` may reference ``grid_x``, the cell index along the x axis.
    """

    def explode_cell_indices(low: Column, high: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
        )

    return (
        df.withColumn("grid_x", explode_cell_indices(bounds.min_x, bounds.max_x))
        .withColumn("grid_y", explode_cell_indices(bounds.min_y, bounds.max_y))
        .select(*df.columns, encode_cell_key(point("grid_")).alias(GRID_KEY))
    )


def plan_grid_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    on: Sequence[str] = (),
    prefix: str = "",
    cell_radii: int = NARROW_CELL_RADII,
    estimate: JoinEstimate | None = None,
) -> BalancedJoin:
    """Plan a spatial join whose candidates include all pairs within ``radius`` that match on ``on``.

    Both sides need finite coordinates. ``left`` is the replicated side, and ``prefix`` is the prefix
    of its coordinate columns. Cells are ``cell_radii`` times the radius wide: wider cells mean less
    replication but more candidate pairs. Passing an ``estimate`` from :func:`estimate_grid_joins`
    avoids a scan of both tables during planning.
    """
    require_positive("radius", radius)
    cell_size = cell_radii * radius
    replicated_df = explode_to_grid_cells(
        left, rect_from_point(point(prefix)).grown(radius), cell_size
    )
    return plan_join(
        replicated_df,
        assign_grid_cell(right, cell_size),
        [GRID_KEY, *on],
        estimate=estimate,
    )


def estimate_grid_joins(
    sample_df: DataFrame, radius: float, on: Sequence[str], cell_radii: Sequence[int]
) -> list[JoinEstimate]:
    """Estimate :func:`plan_grid_join` for each cell width from a single sample of both sides."""
    require_positive("radius", radius)
    cell_size = F.col("variant") * radius
    variants_df = sample_df.withColumn("variant", F.explode(F.lit(list(cell_radii))))
    replicated_df = explode_to_grid_cells(
        variants_df, rect_from_point(point()).grown(radius), cell_size
    )
    # Right rows are not replicated, so count them only in their own cell.
    replicated_df = replicated_df.withColumn(
        "n_right", F.when(F.col(GRID_KEY) == cell_id(cell_size), F.col("n_right"))
    )
    counts_df = replicated_df.dropna("all", subset=["n_left", "n_right"])
    return estimate_joins(counts_df.select("*", key_hash([GRID_KEY, *on])), cell_radii)


def prefilter_near_probes(
    points: DataFrame, probes: DataFrame, radius: float
) -> DataFrame:
    """Keep the points in cells within range of a probe. With few probes, this avoids a shuffle."""
    cell_size = NARROW_CELL_RADII * radius
    probe_cells = (
        explode_to_grid_cells(probes, rect_from_point(point()).grown(radius), cell_size)
        .select(GRID_KEY)
        .distinct()
    )
    return lookup_join(
        assign_grid_cell(points, cell_size), probe_cells, [GRID_KEY]
    ).drop(GRID_KEY)


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    *,
    on: Sequence[str] = (),
    prefix: str = "left_",
) -> DataFrame:
    """Join each left row to every right row within ``radius`` that matches on the ``on`` columns.

    The result has the columns of both sides and ``distance``. Left columns whose name also occurs
    on the right, such as ``x`` and ``y``, get ``prefix``. Pass the smaller table as ``left``. To
    count neighbours rather than list them, use :mod:`trailgrid.operators.neighbourhood`.

    The output rows for each right row are contiguous, so a columnar file stores its values roughly
    once, and a task buffers only the left rows of a cell.
    """
    shared_columns = (set(left.columns) & set(right.columns)) - set(on)
    left = filter_finite_coordinates(left).withColumnsRenamed(
        {name: prefix + name for name in shared_columns}
    )
    return (
        plan_grid_join(left, filter_finite_coordinates(right), radius, on, prefix)
        .swapped()
        .pairs()
        .filter(within_distance(point(prefix), point(), radius))
        .select(
            *left.columns,
            *(name for name in right.columns if name not in on),
            distance(point(prefix), point()).alias("distance"),
        )
    )


def join_segments_to_points(
    segments: DataFrame,
    points: DataFrame,
    radius: float,
    prefix: str,
    pair_cost: float = 1,
) -> DataFrame:
    """Join each segment (``x, y`` to ``end_x, end_y``) to the points within ``radius`` of it.

    The point coordinates are ``<prefix>x, <prefix>y``. A segment is replicated only to the cells
    along it, one grid column at a time, so the cost of a long diagonal segment scales with its
    length rather than the area of its bounding box.
    """
    start = point()
    end = point("end_")
    cell_size = max(_SEGMENT_CELL_SIZE, 2.0 * radius)
    bounds = rect_from_corners(start, end).grown(radius)

    def interpolate_y(x: Column, vertical_fallback: Column) -> Column:
        fraction = F.try_divide(x - start.x, end.x - start.x)
        clamped = F.when(fraction < 0, 0.0).when(fraction > 1, 1.0).otherwise(fraction)
        return F.coalesce(start.y + clamped * (end.y - start.y), vertical_fallback)

    min_x = F.col("grid_x") * cell_size - pad_radius(radius)
    max_x = (F.col("grid_x") + 1) * cell_size + pad_radius(radius)
    clipped_bounds = rect_from_corners(
        Point(min_x, interpolate_y(min_x, start.y)),
        Point(max_x, interpolate_y(max_x, end.y)),
    ).grown(radius)
    segment_cells = explode_to_grid_cells(
        segments,
        bounds._replace(min_y=clipped_bounds.min_y, max_y=clipped_bounds.max_y),
        cell_size,
    )
    return (
        balanced_join(
            segment_cells,
            assign_grid_cell(points, cell_size, prefix),
            [GRID_KEY],
            pair_cost,
        )
        .filter(is_near_segment(point(prefix), start, end, radius))
        .select(*segments.columns, *points.columns)
    )


def explode_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Explode ``cell_x, cell_y`` into its 3x3 neighbourhood as ``adjacent_x, adjacent_y``."""
    for axis in "xy":
        index = F.col(f"cell_{axis}")
        cells = cells.withColumn(
            f"adjacent_{axis}", F.explode(F.array(index - 1, index, index + 1))
        )
    return cells
