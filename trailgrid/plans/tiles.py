"""Spatial partitioning jobs: profile the tile layout and store fixes by tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, CITY_CENTRE, DEFAULT_SEED, SAMPLE_FRACTION
from trailgrid.functions.geometry import RECT_COLUMNS
from trailgrid.model import Box, Circle
from trailgrid.operators.cleaning import DISTINCT_FIXES_SQL
from trailgrid.operators.ranking import repeat_rows
from trailgrid.operators.sampling import poisson_sample
from trailgrid.operators.tiling import compute_tile_bounds, assign_tile_ids
from trailgrid.plans.sql_terms import IN_CENTRE
from trailgrid.sources.csv_files import read_csv, write_csv
from trailgrid.sources.folders import publishing
from trailgrid.sources.lines import USABLE_FIX_LINES_SQL, parse_fixes
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table
from trailgrid.sources.tile_store import TileStore


def write_rectangles(tiles: DataFrame, path: str) -> None:
    """Write a headerless CSV with one ``min_x,max_x,min_y,max_y`` row per tile, ordered by ID."""
    write_csv(
        tiles.repartition(1).sortWithinPartitions("tile_id").select(*RECT_COLUMNS), path
    )


def read_rectangles(spark: SparkSession, path: str) -> DataFrame:
    """Read tile bounds from CSV and add ``origin_x, origin_y, width, height`` for plotting."""
    bounds = read_csv(spark, path, ", ".join(f"{name} double" for name in RECT_COLUMNS))
    return bounds.withColumns(
        {
            "origin_x": F.col("min_x"),
            "origin_y": F.col("min_y"),
            "width": F.col("max_x") - F.col("min_x"),
            "height": F.col("max_y") - F.col("min_y"),
        }
    )


def write_tile_profile(
    lines: DataFrame,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
    columns: int = 8,
    rows: int = 8,
    stable_ids: bool = False,
) -> DataFrame:
    """Sample raw fix lines with replacement, tile them and return each tile's bounds and row count.

    Writes the sampled ``x,y`` to ``<output>/points`` and the bounds to ``<output>/rectangles``.
    Sampling is keyed on each line's text and its index among duplicates, so it is independent of
    input file splits. Set ``stable_ids`` for stored lines to key on ``line_id`` instead, which
    avoids the shuffle needed to number the duplicates.
    """
    sample_keys = ["line_id"] if stable_ids else ["line", "copy"]
    if not stable_ids:
        lines = repeat_rows(lines.groupBy("line").count(), F.col("count"), "copy")
    with publishing(lines.sparkSession, output) as folder:
        sampled_lines = poisson_sample(lines, fraction, seed, sample_keys)
        points = materialize(parse_fixes(sampled_lines).select("x", "y"))
        tiles = materialize(compute_tile_bounds(assign_tile_ids(points, columns, rows)))
        write_csv(points, f"{folder}/points")
        write_rectangles(tiles, f"{folder}/rectangles")
    return tiles


def sampled_tile_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile how a 10% sample of the raw fix lines is partitioned into 64 tiles."""
    lines = read_table(spark, data_dir, "fix_lines")
    return write_tile_profile(
        lines, output or scratch_path(spark, "tile_profile"), stable_ids=True
    )


def tile_rectangles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the POIs into 16 tiles, write the tile bounds and read them back for plotting."""
    output = output or scratch_path(spark, "rectangles")
    tiles = materialize(
        compute_tile_bounds(assign_tile_ids(read_table(spark, data_dir, "pois"), 4, 4))
    )
    write_rectangles(tiles, output)
    rectangles = read_rectangles(spark, output).join(tiles, list(RECT_COLUMNS))
    return rectangles.select("tile_id", "origin_x", "origin_y", "width", "height", "n")


def spatial_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fix with coordinates to one of 32 compact tiles with balanced row counts."""
    return assign_tile_ids(read_table(spark, data_dir, "fixes"), columns=8, rows=4)


def tile_mbrs(
    spark: SparkSession, data_dir: str, columns: int = 8, rows: int = 8
) -> DataFrame:
    """Tile all fixes without sampling and return each tile's bounding rectangle and row count."""
    return compute_tile_bounds(
        assign_tile_ids(read_table(spark, data_dir, "fixes"), columns, rows)
    )


def tiled_range_scan(
    spark: SparkSession, data_dir: str, output: str | None = None, box: Box = CITY_BOX
) -> DataFrame:
    """Store the fixes by tile and read those in ``box``, scanning only intersecting tiles."""
    store = TileStore(spark, output or scratch_path(spark, "tile_store"))
    if not store.exists():
        store.create(read_table(spark, data_dir, "fixes"))
    return store.read_box(box)


def tiled_store_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    circle: Circle = CITY_CENTRE,
) -> DataFrame:
    """Append the parsed fix lines to the tile store and return the stored fixes in ``circle``."""
    store = TileStore(spark, output or scratch_path(spark, "tile_store"))
    if not store.exists():
        store.create(read_table(spark, data_dir, "fixes"), keep_repeats=False)
    store.append(parse_fixes(read_table(spark, data_dir, "fix_lines")))
    return store.read_circle(circle)


DELIVERED_FIXES_IN_CENTRE_SQL = f"""
SELECT * FROM ({DISTINCT_FIXES_SQL} UNION SELECT id, oid, x, y, ts FROM ({USABLE_FIX_LINES_SQL}))
WHERE {IN_CENTRE}
"""
