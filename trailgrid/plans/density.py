"""Density maps of fixes, in tabular form for plotting or for a map server."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX
from trailgrid.functions.geometry import Point, bounding_rect, cell, in_box
from trailgrid.model import TRAJECTORY_KEYS, Box
from trailgrid.operators.cleaning import (
    DISTINCT_FIXES_SQL,
    deduplicate_fixes,
    filter_finite_coordinates,
)
from trailgrid.operators.grid import explode_adjacent_cells
from trailgrid.plans.sql_terms import IN_CITY
from trailgrid.sources.folders import publishing
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table


def rasterize(points: DataFrame, width: int = 500) -> DataFrame:
    """Count finite points per pixel of a raster over their extent, preserving the aspect ratio.

    The rightmost points map to pixel ``width``. A zero-width extent maps to a single pixel.
    """
    points = filter_finite_coordinates(points)
    extent = points.agg(*bounding_rect()).fillna(0.0).first()
    w = extent.max_x - extent.min_x
    h = extent.max_y - extent.min_y
    px = (F.col("x") - extent.min_x) / w * width if w else F.lit(0.0)
    py = (F.col("y") - extent.min_y) / h * (width * h / w) if w and h else F.lit(0.0)
    pixels = points.select(F.floor(px).alias("px"), F.floor(py).alias("py"))
    return pixels.groupBy("px", "py").agg(F.count("*").alias("n"))


def density_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes per pixel of a scatter plot that is 500 pixels wide."""
    return rasterize(read_table(spark, data_dir, "fixes"))


DENSITY_RASTER_SQL = """
SELECT CASE WHEN w = 0 THEN 0 ELSE floor((x - min_x) / w * 500) END::BIGINT AS px,
       if(w = 0 OR h = 0, 0, floor((y - min_y) / h * (500 * h / w)))::BIGINT AS py,
       count(*) AS n
FROM (SELECT x, y, min(x) OVER () AS min_x, min(y) OVER () AS min_y,
             max(x) OVER () - min_x AS w, max(y) OVER () - min_y AS h
      FROM fixes WHERE isfinite(x) AND isfinite(y))
GROUP BY ALL
"""


def build_density_pyramid(
    fixes: DataFrame, base_cell_size: int = 100, levels: int = 8
) -> DataFrame:
    """Count distinct fixes and objects per cell, doubling the cell size from ``base_cell_size``.

    Fixes are aggregated once, by base cell and object; every level is rolled up from that result.
    """
    base_counts = deduplicate_fixes(fixes).groupBy(*cell(base_cell_size), "oid").count()
    parent_cells = (
        F.struct(
            F.lit(base_cell_size << level).alias("cell_size"),
            F.shiftright("cell_x", level).alias("cell_x"),
            F.shiftright("cell_y", level).alias("cell_y"),
        )
        for level in range(levels)
    )
    return (
        base_counts.select("oid", "count", F.inline(F.array(*parent_cells)))
        .groupBy("cell_size", "cell_x", "cell_y")
        .agg(
            F.sum("count").alias("n_fixes"), F.count_distinct("oid").alias("n_objects")
        )
    )


def density_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write heatmap layers for eight zoom levels, each as an independently readable partition."""
    output = output or scratch_path(spark, "pyramid")
    layers = build_density_pyramid(read_table(spark, data_dir, "fixes"))
    with publishing(spark, output) as staging_dir:
        layers.write.partitionBy("cell_size").parquet(staging_dir)
    return spark.read.schema(layers.schema).parquet(output).select(*layers.columns)


DENSITY_PYRAMID_SQL = f"""
SELECT cell_size, floor(x / cell_size)::BIGINT AS cell_x, floor(y / cell_size)::BIGINT AS cell_y,
       count(*) AS n_fixes, count(DISTINCT oid) AS n_objects
FROM ({DISTINCT_FIXES_SQL}), (SELECT (100 << level)::INT AS cell_size FROM range(8) levels(level))
GROUP BY ALL
"""


def build_quadtree(
    fixes: DataFrame, box: Box = CITY_BOX, capacity: int = 200, max_depth: int = 12
) -> DataFrame:
    """Return the non-empty leaves of a quadtree that splits nodes with over ``capacity`` fixes.

    Counts for all depths are rolled up at once from the finest grid, rather than level by level.
    """
    cells_per_side = 1 << max_depth

    def edge_coordinate(index: Column, origin: float, extent: float) -> Column:
        return index * (extent / cells_per_side) + origin

    def finest_cell_index(value: Column, origin: float, extent: float) -> Column:
        # Compare with the nearest edge instead of dividing, so a fix on it goes to the lower cell.
        nearest_edge = F.floor(
            (value - origin) / (extent or 1.0) * cells_per_side + 0.5
        )
        return F.greatest(
            nearest_edge
            - (value <= edge_coordinate(nearest_edge, origin, extent)).cast("int"),
            F.lit(0),
        )

    axes = {"x": (box.min_x, box.width), "y": (box.min_y, box.height)}
    finest_counts = (
        deduplicate_fixes(fixes.filter(in_box(box)))
        .groupBy(
            *(finest_cell_index(F.col(axis), *axes[axis]).alias(axis) for axis in axes)
        )
        .count()
    )

    # `height` is the number of levels below a node; x and y are its indices within its level.
    def ancestor_index(axis: str, height: Column) -> Column:
        return F.call_function("shiftright", F.col(axis), height)

    height = F.col("height")
    nodes = (
        finest_counts.withColumn("height", F.explode(F.lit(list(range(max_depth + 1)))))
        .groupBy("height", *(ancestor_index(axis, height).alias(axis) for axis in axes))
        .agg(F.sum("count").alias("n"))
    )
    sibling_window = Window.partitionBy(
        "height", F.shiftright("x", 1), F.shiftright("y", 1)
    )
    leaves = (
        nodes.withColumn("parent_n", F.sum("n").over(sibling_window))
        .filter((F.col("parent_n") > capacity) | (height == max_depth))
        .filter((F.col("n") <= capacity) | (height == 0))
    )

    def quadrant_digit(bit: Column) -> Column:
        return (ancestor_index("x", bit) % 2 * 2 + ancestor_index("y", bit) % 2).cast(
            "string"
        )

    def node_bound(axis: str, offset: int) -> Column:
        return edge_coordinate(
            F.call_function("shiftleft", F.col(axis) + offset, height), *axes[axis]
        )

    bits = F.filter(
        F.sequence(F.lit(max_depth), F.lit(0)), lambda bit: bit < max_depth - height
    )
    return leaves.select(
        F.array_join(F.transform(bits, quadrant_digit), "").alias("quad_path"),
        node_bound("x", 0).alias("min_x"),
        node_bound("x", 1).alias("max_x"),
        node_bound("y", 0).alias("min_y"),
        node_bound("y", 1).alias("max_y"),
        "n",
    )


def quadtree_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an adaptive grid over the city, with smaller cells where fixes are dense."""
    return build_quadtree(read_table(spark, data_dir, "fixes"))


QUADTREE_CELLS_SQL = f"""
WITH RECURSIVE placed(x, y, quad_path, min_x, max_x, min_y, max_y, n) AS (
    SELECT x, y, '', -339220::DOUBLE, -309375::DOUBLE, 4444725::DOUBLE, 4478070::DOUBLE,
           count(*) OVER ()
    FROM ({DISTINCT_FIXES_SQL}) WHERE {IN_CITY}
    UNION ALL
    SELECT x, y, path, if(x > mid_x, mid_x, min_x), if(x > mid_x, max_x, mid_x),
           if(y > mid_y, mid_y, min_y), if(y > mid_y, max_y, mid_y),
           count(*) OVER (PARTITION BY path)
    FROM (SELECT *, (min_x + max_x) / 2 AS mid_x, (min_y + max_y) / 2 AS mid_y,
                 quad_path || (2 * (x > mid_x)::INT + (y > mid_y)::INT) AS path
          FROM placed WHERE n > 200 AND len(quad_path) < 12))
SELECT DISTINCT * EXCLUDE (x, y) FROM placed WHERE n <= 200 OR len(quad_path) = 12
"""


def compute_getis_ord(
    fixes: DataFrame, box: Box = CITY_BOX, cell_size: float = 500.0
) -> DataFrame:
    """Return the trajectory count ``n`` and Getis-Ord Gi* score ``z`` per grid cell in ``box``.

    The score compares a cell and its up to eight neighbours with the whole grid. It is null if all
    cells have the same count.
    """
    n_cols = math.floor(box.width / cell_size) + 1
    n_rows = math.floor(box.height / cell_size) + 1
    n_cells = n_cols * n_rows
    offset = Point(F.col("x") - box.min_x, F.col("y") - box.min_y)
    cell_counts = (
        fixes.filter(in_box(box))
        .groupBy(*cell(cell_size, offset))
        .agg(F.count_distinct(*TRAJECTORY_KEYS).alias("n"))
    )
    all_cells = fixes.sparkSession.range(n_cells).select(
        F.floor(F.col("id") / n_rows).alias("cell_x"),
        (F.col("id") % n_rows).alias("cell_y"),
    )
    grid = materialize(
        all_cells.join(cell_counts, ["cell_x", "cell_y"], "left").fillna(0, ["n"])
    )
    mean, stddev = grid.agg(F.avg("n"), F.stddev_pop("n")).first()

    is_centre = (F.col("adjacent_x") == F.col("cell_x")) & (
        F.col("adjacent_y") == F.col("cell_y")
    )
    n_local = F.count("*")
    std_error = (
        F.sqrt(F.try_divide(n_local * (n_cells - n_local), F.lit(n_cells - 1))) * stddev
    )
    return (
        explode_adjacent_cells(grid)
        .groupBy("adjacent_x", "adjacent_y")
        .agg(
            F.max(F.when(is_centre, F.col("n"))).alias("own"),
            F.try_divide(F.sum("n") - n_local * mean, std_error).alias("z"),
        )
        .filter(F.col("own").isNotNull())
        .toDF("cell_x", "cell_y", "n", "z")
    )


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the city's 500 m cells to identify statistically significant hot and cold spots."""
    return compute_getis_ord(read_table(spark, data_dir, "fixes"))


HOTSPOT_SIGNIFICANCE_SQL = f"""
WITH seen AS (
    SELECT DISTINCT floor((x + 339220) / 500)::BIGINT AS cell_x,
           floor((y - 4444725) / 500)::BIGINT AS cell_y, id, oid
    FROM fixes WHERE {IN_CITY}),
grid AS (
    SELECT cell_x, cell_y, count(id) AS n, avg(n) OVER () AS m, stddev_pop(n) OVER () AS s
    FROM range(60) xs(cell_x) CROSS JOIN range(67) ys(cell_y)
    LEFT JOIN seen USING (cell_x, cell_y) GROUP BY 1, 2)
SELECT cell_x, cell_y, n, (total - w * m) / (nullif(s, 0) * sqrt((4020 * w - w * w) / 4019)) AS z
FROM (SELECT a.*, count(*) AS w, sum(b.n) AS total FROM grid a JOIN grid b
      ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY ALL)
"""
