"""Spatial range queries and traffic counts for saved searches, geofences and district polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, CITY_CENTRE, RESTAURANT_KEYWORD
from trailgrid.functions.geometry import RECT_COLUMNS, in_box, in_circle
from trailgrid.model import TRAJECTORY_KEYS, Box, Circle
from trailgrid.operators.cleaning import (
    DISTINCT_FIXES_SQL,
    DISTINCT_POIS_SQL,
    deduplicate_fixes,
    get_poi_locations,
)
from trailgrid.operators.ranges import (
    join_points_to_circles,
    join_points_to_polygons,
    count_traffic_per_search,
)
from trailgrid.plans.sql_terms import IN_CENTRE, IN_CITY, squared
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

VALID_FENCES_SQL = """
SELECT * FROM geofences WHERE isfinite(x) AND isfinite(y) AND isfinite(radius) AND radius >= 0
"""


def box_range(spark: SparkSession, data_dir: str, box: Box = CITY_BOX) -> DataFrame:
    """Return the stored fixes in a box. The filter is pushed down, so no index is needed."""
    return read_table(spark, data_dir, "fixes").filter(in_box(box))


FIXES_IN_CITY_SQL = f"SELECT * FROM fixes WHERE {IN_CITY}"


def circle_range(
    spark: SparkSession, data_dir: str, circle: Circle = CITY_CENTRE
) -> DataFrame:
    """Return the stored fixes in a circle. Its bounding box filter is pushed down to the scan."""
    return read_table(spark, data_dir, "fixes").filter(in_circle(circle))


FIXES_IN_CENTRE_SQL = f"SELECT * FROM fixes WHERE {IN_CENTRE}"


def run_range_queries(boxes: DataFrame, fixes: DataFrame) -> DataFrame:
    """Count the distinct fixes, trajectories and objects in each saved box and time range.

    Identical searches saved under different IDs are deduplicated and evaluated once.
    """
    search_columns = [*RECT_COLUMNS, "from_ts", "to_ts"]
    searches = boxes.select(*search_columns).distinct()
    counts = materialize(
        count_traffic_per_search(searches, materialize(deduplicate_fixes(fixes)))
    )
    # Struct equality is null-safe per field, so searches with open-ended ranges still match.
    join_key = F.struct(*search_columns)
    return (
        boxes.select("box_id", join_key.alias("terms"))
        .join(counts.withColumn("terms", join_key), "terms", "left")
        .select("box_id", "n_fixes", "n_trajectories", "n_objects")
        .fillna(0)
    )


def box_range_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in one job."""
    boxes = read_table(spark, data_dir, "search_boxes")
    fixes = read_table(spark, data_dir, "fixes")
    return run_range_queries(boxes, fixes)


BOX_RANGE_BATCH_SQL = f"""
WITH found AS (
    SELECT box_id, id, oid FROM search_boxes JOIN ({DISTINCT_FIXES_SQL})
      ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
    WHERE isfinite(min_x) AND isfinite(max_x) AND isfinite(min_y) AND isfinite(max_y)
      AND (from_ts IS NULL OR from_ts <= ts) AND (to_ts IS NULL OR ts < to_ts))
SELECT box_id, count(id) AS n_fixes,
       count(DISTINCT (id, oid)) FILTER (id IS NOT NULL) AS n_trajectories,
       count(DISTINCT oid) AS n_objects
FROM search_boxes LEFT JOIN found USING (box_id) GROUP BY ALL
"""


def count_traffic_in_fences(fences: DataFrame, fixes: DataFrame) -> DataFrame:
    """Count the distinct fixes and trajectories per geofence, with the first and last timestamp."""
    traffic = (
        join_points_to_circles(fences, deduplicate_fixes(fixes), "fence_id")
        .groupBy("fence_id")
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_distinct(*TRAJECTORY_KEYS).alias("n_trajectories"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return fences.select("fence_id").join(traffic, "fence_id", "left").fillna(0)


def circle_range_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traffic inside every circular geofence in one job."""
    fences = read_table(spark, data_dir, "geofences")
    fixes = read_table(spark, data_dir, "fixes")
    return count_traffic_in_fences(fences, fixes)


CIRCLE_RANGE_BATCH_SQL = f"""
WITH found AS (
    SELECT fence_id, id, oid, ts FROM ({VALID_FENCES_SQL}) g
    JOIN ({DISTINCT_FIXES_SQL}) f ON {squared("f", "g")} <= radius * radius)
SELECT fence_id, count(id) AS n_fixes,
       count(DISTINCT (id, oid)) FILTER (id IS NOT NULL) AS n_trajectories,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM geofences LEFT JOIN found USING (fence_id) GROUP BY ALL
"""


def count_traffic_in_districts(
    districts: DataFrame,
    fixes: DataFrame,
    pois: DataFrame,
    keyword: str = RESTAURANT_KEYWORD,
) -> DataFrame:
    """Count the distinct fixes, objects and matching POIs per district, including its boundary."""
    points = (
        deduplicate_fixes(fixes)
        .select("x", "y", "oid")
        .unionByName(get_poi_locations(pois, keyword), allowMissingColumns=True)
    )
    counts = (
        join_points_to_polygons(districts, points, "district_id")
        .groupBy("district_id")
        .agg(
            F.count("oid").alias("n_fixes"),
            F.count_distinct("oid").alias("n_objects"),
            F.count("poi_id").alias("n_restaurants"),
        )
    )
    return districts.select("district_id").join(counts, "district_id", "left").fillna(0)


def district_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes, objects and restaurants in each borough and park."""
    tables = (
        read_table(spark, data_dir, name) for name in ("districts", "fixes", "pois")
    )
    return count_traffic_in_districts(*tables)


DISTRICT_TRAFFIC_SQL = f"""
WITH vertices AS (
    SELECT district_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM districts
    WHERE len(ring) >= 3
      AND len(list_filter(ring, lambda v: isfinite(v.x) AND isfinite(v.y))) = len(ring)),
points AS (
    SELECT id, oid, ts, x, y, NULL AS poi_id FROM ({DISTINCT_FIXES_SQL})
    UNION ALL SELECT NULL, NULL, NULL, x, y, poi_id
    FROM ({DISTINCT_POIS_SQL}) WHERE contains(tags, 'restaurant')),
inside AS (
    SELECT district_id, oid, poi_id
    FROM (SELECT *, (b.x - a.x) * (y - a.y) - (b.y - a.y) * (x - a.x) AS side
          FROM vertices JOIN points ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
    GROUP BY district_id, id, oid, ts, x, y, poi_id
    HAVING bool_or(side = 0 AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
        OR count(*) FILTER (y < greatest(a.y, b.y) AND side * (b.y - a.y) < 0) % 2 = 1)
SELECT district_id, count(oid) AS n_fixes, count(DISTINCT oid) AS n_objects,
       count(poi_id) AS n_restaurants
FROM districts LEFT JOIN inside USING (district_id) GROUP BY ALL
"""
