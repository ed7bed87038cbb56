"""Spatial joins on fixes: distance join to POIs, distance self-join and nearest-POI lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import NEAR_RADIUS
from trailgrid.model import FIX_COLUMNS, TRAJECTORY_KEYS
from trailgrid.operators.cleaning import (
    DISTINCT_FIXES_SQL,
    DISTINCT_POIS_SQL,
    deduplicate_fixes,
    filter_finite_coordinates,
    get_poi_locations,
    aggregate_by_position,
)
from trailgrid.operators.grid import join_within_radius
from trailgrid.operators.nearest import find_nearest_sites
from trailgrid.operators.neighbourhood import sum_weights_by_owner
from trailgrid.plans.sql_terms import within_radius_sql, squared
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table


def join_pois_to_fixes(
    pois: DataFrame, fixes: DataFrame, radius: float = NEAR_RADIUS
) -> DataFrame:
    """Join distinct POIs to distinct fixes within ``radius`` and include each pair's distance."""
    pairs = join_within_radius(
        get_poi_locations(pois), materialize(deduplicate_fixes(fixes)), radius
    )
    return pairs.select("poi_id", *FIX_COLUMNS, "distance")


def distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every POI to every fix within 100 m of it."""
    return join_pois_to_fixes(
        read_table(spark, data_dir, "pois"), read_table(spark, data_dir, "fixes")
    )


DISTANCE_JOIN_SQL = f"""
SELECT poi_id, f.*, sqrt({squared("p", "f")}) AS distance
FROM ({DISTINCT_POIS_SQL}) p JOIN ({DISTINCT_FIXES_SQL}) f ON {within_radius_sql("p", "f")}
"""


def count_neighbours_by_owner(
    fixes: DataFrame, radius: float = NEAR_RADIUS
) -> DataFrame:
    """Count the fixes within ``radius`` of each distinct fix, including the fix itself.

    Counts are reported in total, for the same trajectory and for other objects.
    ``nearest_foreign`` is the distance to the nearest neighbour from another object, or null.
    """
    fixes = materialize(deduplicate_fixes(fixes))
    match_keys = {
        "n_neighbours": (),
        "n_same_trajectory": TRAJECTORY_KEYS,
        "n_same_object": ("oid",),
    }
    fix_positions = materialize(aggregate_by_position(fixes, *TRAJECTORY_KEYS))
    return sum_weights_by_owner(
        fixes, fix_positions, radius, match_keys, other="oid"
    ).select(
        *FIX_COLUMNS,
        "n_neighbours",
        "n_same_trajectory",
        (F.col("n_neighbours") - F.col("n_same_object")).alias("n_foreign"),
        F.col("nearest_other").alias("nearest_foreign"),
    )


def distance_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fix's neighbours within 100 m: total, same trajectory and other objects."""
    return count_neighbours_by_owner(read_table(spark, data_dir, "fixes"))


DISTANCE_SELF_JOIN_SQL = f"""
SELECT a.*, count(*) AS n_neighbours,
       count(*) FILTER (a.id = b.id AND a.oid = b.oid) AS n_same_trajectory,
       count(*) FILTER (a.oid <> b.oid) AS n_foreign,
       sqrt(min({squared("a", "b")}) FILTER (a.oid <> b.oid)) AS nearest_foreign
FROM ({DISTINCT_FIXES_SQL}) a JOIN ({DISTINCT_FIXES_SQL}) b ON {within_radius_sql("a", "b")} GROUP BY ALL
"""


def add_nearest_poi(fixes: DataFrame, pois: DataFrame) -> DataFrame:
    """Add the nearest POI to each distinct fix, breaking ties by smallest id; null if no POIs."""
    fixes = deduplicate_fixes(fixes)
    if filter_finite_coordinates(pois).isEmpty():
        null_literal = F.lit(None)
        return fixes.withColumns(
            {
                "poi_id": null_literal.cast("long"),
                "distance": null_literal.cast("double"),
            }
        )
    return find_nearest_sites(fixes, get_poi_locations(pois), "poi_id").drop("place")


def nearest_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest POI for every fix, with no distance limit."""
    return add_nearest_poi(
        read_table(spark, data_dir, "fixes"), read_table(spark, data_dir, "pois")
    )


NEAREST_POI_SQL = f"""
WITH f AS ({DISTINCT_FIXES_SQL}), p AS ({DISTINCT_POIS_SQL}),
closest AS (SELECT f.x, f.y, min({squared("f", "p")}) AS squared FROM f, p GROUP BY ALL)
SELECT f.*, poi_id, sqrt(squared) AS distance
FROM f LEFT JOIN (SELECT c.*, min(poi_id) AS poi_id FROM closest c
                  JOIN p ON {squared("c", "p")} = squared GROUP BY ALL) USING (x, y)
"""
