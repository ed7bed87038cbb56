"""Spatial clustering to find common destinations and hotspot regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, NEAR_RADIUS
from trailgrid.functions.geometry import (
    cell_id,
    encode_cell_key,
    decode_cell_key,
    in_box,
    point,
    squared_distance,
)
from trailgrid.model import TRAJECTORY_KEYS
from trailgrid.operators.cleaning import (
    DISTINCT_FIXES_SQL,
    deduplicate_fixes,
    filter_timestamped_fixes,
    aggregate_by_position,
)
from trailgrid.operators.components import (
    connected_components,
    group_by_proximity,
    relabel_with_components,
)
from trailgrid.operators.grid import join_within_radius, explode_adjacent_cells
from trailgrid.operators.kmeans import grid_kmeans
from trailgrid.operators.neighbourhood import sum_weights_within_radius
from trailgrid.operators.sequence import LAST_FIXES_SQL, get_last_positions
from trailgrid.operators.skew import join_summary
from trailgrid.plans.sql_terms import cell_columns_sql, within_radius_sql, squared
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table


def dbscan(
    points: DataFrame, radius: float = NEAR_RADIUS, min_points: int = 4
) -> DataFrame:
    """Label points as ``core``, ``border`` or ``noise`` and assign them to DBSCAN clusters.

    A cluster is identified by its core point with the smallest x, then y. A border point is
    assigned to the cluster of its nearest core point, out of fewer than ``min_points`` candidates.
    """
    positions = materialize(aggregate_by_position(points))
    densities = sum_weights_within_radius(positions.drop("weight"), positions, radius)
    densities = materialize(
        densities.select("x", "y", (F.col("nearby") >= min_points).alias("is_core"))
    )

    core_groups = group_by_proximity(densities.filter("is_core"), radius)
    cluster_ids = core_groups.groupBy("group").agg(
        F.min(F.struct("x", "y")).alias("cluster")
    )
    core_points = materialize(
        join_summary(core_groups, cluster_ids, ["group"]).drop("group")
    )

    distance_order = F.struct(squared_distance(point("left_"), point()), "x", "y")
    border_points = (
        join_within_radius(densities.filter(~F.col("is_core")), core_points, radius)
        .groupBy("left_x", "left_y")
        .agg(F.min_by("cluster", distance_order).alias("cluster"))
        .toDF(*core_points.columns)
    )
    labelled_points = core_points.withColumn("kind", F.lit("core")).union(
        border_points.withColumn("kind", F.lit("border"))
    )
    return points.join(labelled_points, ["x", "y"], "left").select(
        *points.columns,
        F.coalesce("kind", F.lit("noise")).alias("point_kind"),
        F.col("cluster.x").alias("cluster_x"),
        F.col("cluster.y").alias("cluster_y"),
    )


def place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common destinations by clustering trajectory end points with DBSCAN."""
    destinations = materialize(
        get_last_positions(
            filter_timestamped_fixes(read_table(spark, data_dir, "fixes"))
        )
    )
    return dbscan(destinations).select(
        *TRAJECTORY_KEYS, "point_kind", "cluster_x", "cluster_y"
    )


PLACE_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED ({LAST_FIXES_SQL}),
cores AS (
    SELECT DISTINCT a.x, a.y FROM e a JOIN e b ON {within_radius_sql("a", "b")}
    GROUP BY a.id, a.oid, a.x, a.y HAVING count(*) >= 4),
links AS (SELECT a.x, a.y, b.x AS to_x, b.y AS to_y FROM cores a JOIN cores b ON {within_radius_sql("a", "b")}),
reach(cluster_x, cluster_y, x, y) AS (
    SELECT x, y, x, y FROM cores
    UNION SELECT cluster_x, cluster_y, to_x, to_y FROM reach JOIN links USING (x, y)),
named AS (SELECT DISTINCT ON (x, y) * FROM reach ORDER BY cluster_x, cluster_y)
SELECT DISTINCT ON (id, oid) id, oid,
       CASE WHEN c.x IS NULL THEN 'noise' WHEN c.x = e.x AND c.y = e.y THEN 'core'
            ELSE 'border' END AS point_kind,
       cluster_x, cluster_y
FROM e LEFT JOIN named c ON {within_radius_sql("e", "c")} ORDER BY {squared("e", "c")}, c.x, c.y
"""


def find_hotspot_regions(
    fixes: DataFrame, cell_size: float = 100.0, min_objects: int = 3
) -> DataFrame:
    """Merge adjacent cells with at least ``min_objects`` each into regions, keyed by first cell."""
    node = cell_id(cell_size).alias("node")
    visits = materialize(
        deduplicate_fixes(fixes).groupBy(node, "oid").agg(F.count("*").alias("n"))
    )
    dense_cells = materialize(
        visits.groupBy("node")
        .count()
        .filter(F.col("count") >= min_objects)
        .select("node")
    )
    edges = (
        explode_adjacent_cells(
            dense_cells.select("node", *decode_cell_key(F.col("node")))
        )
        .select(
            F.col("node").alias("src"), encode_cell_key(point("adjacent_")).alias("dst")
        )
        .join(dense_cells.toDF("dst"), "dst")
    )
    regions = relabel_with_components(
        dense_cells.withColumn("region", F.col("node")),
        "region",
        connected_components(edges),
    )
    region_sizes = regions.groupBy("region").agg(F.count("*").alias("n_cells"))
    region_traffic = (
        visits.join(regions, "node")
        .groupBy("region")
        .agg(F.sum("n").alias("n_fixes"), F.count_distinct("oid").alias("n_objects"))
    )
    region_stats = region_sizes.join(region_traffic, "region")
    return region_stats.select(
        *decode_cell_key(F.col("region")), "n_cells", "n_fixes", "n_objects"
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dense 100 m cells into regions of any shape, such as squares and whole streets."""
    return find_hotspot_regions(read_table(spark, data_dir, "fixes"))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE f AS (SELECT oid, {cell_columns_sql(100)} FROM ({DISTINCT_FIXES_SQL})),
busy AS (SELECT cell_x AS x, cell_y AS y FROM f GROUP BY ALL HAVING count(DISTINCT oid) >= 3),
links AS (
    SELECT a.x, a.y, b.x AS to_x, b.y AS to_y
    FROM busy a JOIN busy b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND abs(a.y - b.y) <= 1),
reach(first_x, first_y, x, y) AS (
    SELECT x, y, x, y FROM busy
    UNION SELECT first_x, first_y, to_x, to_y FROM reach JOIN links USING (x, y)
    WHERE (first_x, first_y) < (to_x, to_y))
SELECT first_x AS cell_x, first_y AS cell_y, count(DISTINCT (x, y)) AS n_cells,
       count(*) AS n_fixes, count(DISTINCT oid) AS n_objects
FROM (SELECT DISTINCT ON (x, y) * FROM reach ORDER BY first_x, first_y)
JOIN f ON x = f.cell_x AND y = f.cell_y GROUP BY first_x, first_y
"""


def destination_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 k-means centroids to the trajectory end points within the city."""
    destinations = get_last_positions(
        filter_timestamped_fixes(read_table(spark, data_dir, "fixes"))
    )
    return grid_kmeans(
        aggregate_by_position(destinations.filter(in_box(CITY_BOX))), CITY_BOX, side=4
    )
