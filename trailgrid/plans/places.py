"""POI tag analysis: tag counts, footfall by amenity type and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, NEAR_RADIUS
from trailgrid.functions.clock import is_workday
from trailgrid.functions.geometry import in_box
from trailgrid.functions.tags import POI_TAGS_SQL, parse_tag_pairs, get_tag_values
from trailgrid.model import TRAJECTORY_KEYS, Box
from trailgrid.operators.cleaning import (
    TRACK_POINTS_SQL,
    filter_finite_coordinates,
    get_track_points,
)
from trailgrid.operators.components import group_by_proximity
from trailgrid.operators.packs import SpatialBitmaskIndex
from trailgrid.operators.skew import join_summary
from trailgrid.plans.sql_terms import IN_CITY, ON_WORKDAY, within_radius_sql
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table


def count_tags(pois: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Count POIs per tag key and value, in total and inside ``box``."""
    return (
        pois.distinct()
        .select(
            in_box(box).alias("inside"), F.inline(F.array_distinct(parse_tag_pairs()))
        )
        .groupBy("tag_key", "tag_value")
        .agg(F.count("*").alias("n_pois"), F.count_if("inside").alias("n_in_city"))
    )


def poi_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs per tag, overall and in the city."""
    return count_tags(read_table(spark, data_dir, "pois"))


POI_TAG_COUNTS_SQL = f"""
SELECT tag_key, tag_value, count(DISTINCT poi_id) AS n_pois,
       count(DISTINCT poi_id) FILTER {IN_CITY} AS n_in_city
FROM ({POI_TAGS_SQL}) GROUP BY ALL
"""


def count_footfall_by_amenity(
    pois: DataFrame, fixes: DataFrame, radius: float = NEAR_RADIUS
) -> DataFrame:
    """Count fixes and trajectories near each amenity type by hour, for workdays and weekends.

    A fix is counted once per amenity type, even if several POIs of that type are nearby.
    """
    amenity = F.explode(get_tag_values("amenity")).alias("amenity")
    amenities = materialize(
        filter_finite_coordinates(pois).select("x", "y", amenity).distinct()
    )
    spatial_index = SpatialBitmaskIndex(get_track_points(fixes), radius)
    return (
        spatial_index.unpack(spatial_index.reached_by(amenities, ["amenity"]))
        .groupBy(
            "amenity", is_workday().alias("is_workday"), F.hour("ts").alias("hour")
        )
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_distinct(*TRAJECTORY_KEYS).alias("n_trajectories"),
        )
    )


def amenity_hourly_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly footfall near each amenity type."""
    pois = read_table(spark, data_dir, "pois")
    fixes = read_table(spark, data_dir, "fixes")
    return count_footfall_by_amenity(pois, fixes)


AMENITY_HOURLY_FOOTFALL_SQL = f"""
SELECT amenity, {ON_WORKDAY} AS is_workday, hour(ts)::INT AS hour, count(*) AS n_fixes,
       count(DISTINCT (id, oid)) AS n_trajectories
FROM (SELECT DISTINCT tag_value AS amenity, f.*
      FROM ({POI_TAGS_SQL}) p JOIN ({TRACK_POINTS_SQL}) f ON {within_radius_sql("p", "f")}
      WHERE tag_key = 'amenity')
GROUP BY ALL
"""


def group_duplicate_pois(pois: DataFrame, radius: float = NEAR_RADIUS) -> DataFrame:
    """Group POIs with the same name into connected components, linking pairs within ``radius``.

    Return each POI with its group's smallest id as ``keep_id``, along with the ``group_size``.
    """
    join_keys = ["name", "x", "y"]
    name = F.get(get_tag_values("name"), 0).alias("name")
    distinct_pois = materialize(pois.select("poi_id", name, "x", "y").distinct())
    groups = group_by_proximity(
        filter_finite_coordinates(distinct_pois).filter(F.col("name").isNotNull()),
        radius,
        ["name"],
    )
    members = distinct_pois.join(groups, join_keys).select("poi_id", "group")
    group_stats = members.groupBy("group").agg(
        F.min("poi_id").alias("first"), F.count("*").alias("size")
    )
    return distinct_pois.join(
        join_summary(members, group_stats, ["group"]), "poi_id", "left"
    ).select(
        "poi_id",
        F.coalesce("first", "poi_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def duplicate_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate POI records that refer to the same place."""
    return group_duplicate_pois(read_table(spark, data_dir, "pois"))


DUPLICATE_POIS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT poi_id, x, y, arg_min(tag_value, item_no) AS name FROM ({POI_TAGS_SQL})
    WHERE tag_key = 'name' AND isfinite(x) AND isfinite(y) GROUP BY ALL),
links AS (
    SELECT a.poi_id AS src, b.poi_id AS dst
    FROM named a JOIN named b ON a.name = b.name AND {within_radius_sql("a", "b")}),
reach(poi_id, other) AS (
    SELECT poi_id, poi_id FROM pois UNION SELECT poi_id, dst FROM reach JOIN links ON src = other)
SELECT poi_id, min(other) AS keep_id, count(*) AS group_size FROM reach GROUP BY ALL
"""
