"""Restaurant queries: bounding-box search, nearest neighbours and competition metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, NEAR_RADIUS, RESTAURANT_KEYWORD
from trailgrid.functions.geometry import in_box
from trailgrid.model import TRAJECTORY_KEYS, Box
from trailgrid.operators.cleaning import (
    DISTINCT_FIXES_SQL,
    DISTINCT_POIS_SQL,
    get_poi_locations,
    filter_timestamped_fixes,
    get_track_positions,
)
from trailgrid.operators.nearest import find_nearest_sites
from trailgrid.operators.neighbourhood import sum_weights_by_owner
from trailgrid.operators.packs import SpatialBitmaskIndex, count_distinct_labels
from trailgrid.operators.sequence import LAST_FIXES_SQL, get_last_positions
from trailgrid.plans.sql_terms import IN_CITY, within_radius_sql, squared
from trailgrid.sources.csv_files import write_poi_files
from trailgrid.sources.lines import USABLE_POI_LINES_SQL, parse_pois
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table

_RESTAURANTS_SQL = f"{DISTINCT_POIS_SQL} AND contains(tags, 'restaurant')"


def filter_pois_in_box(
    pois: DataFrame, box: Box = CITY_BOX, keyword: str = RESTAURANT_KEYWORD
) -> DataFrame:
    """Return the POIs in ``box`` whose tags contain ``keyword`` (literal, case-sensitive match)."""
    return pois.filter(in_box(box) & F.col("tags").contains(keyword))


def restaurants_in_box(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw POI lines and write the city's restaurants to a CSV directory."""
    restaurants = filter_pois_in_box(
        parse_pois(read_table(spark, data_dir, "poi_lines"))
    )
    return write_poi_files(restaurants, output or scratch_path(spark, "restaurants"))


RESTAURANTS_IN_BOX_SQL = f"""
SELECT poi_id, tags, x, y FROM ({USABLE_POI_LINES_SQL})
WHERE {IN_CITY} AND contains(tags, 'restaurant')
"""


def find_pois_nearest_to_destinations(
    fixes: DataFrame, pois: DataFrame, keyword: str = RESTAURANT_KEYWORD, k: int = 5
) -> DataFrame:
    """Return the ``k`` matching POIs nearest each trajectory's last fix, with no distance limit."""
    destinations = get_last_positions(filter_timestamped_fixes(fixes))
    return find_nearest_sites(
        destinations, get_poi_locations(pois, keyword), "poi_id", k
    ).drop("x", "y")


def nearest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five restaurants nearest to each trajectory's destination."""
    fixes = read_table(spark, data_dir, "fixes")
    pois = read_table(spark, data_dir, "pois")
    return find_pois_nearest_to_destinations(fixes, pois)


NEAREST_RESTAURANTS_SQL = f"""
SELECT id, oid,
       row_number() OVER (PARTITION BY id, oid ORDER BY {squared("e", "p")}, poi_id)::INT AS place,
       poi_id, sqrt({squared("e", "p")}) AS distance
FROM ({LAST_FIXES_SQL}) e, ({_RESTAURANTS_SQL}) p QUALIFY place <= 5
"""


def compute_competition_metrics(
    pois: DataFrame,
    fixes: DataFrame,
    keyword: str = RESTAURANT_KEYWORD,
    competitor_radius: float = 500.0,
    traffic_radius: float = NEAR_RADIUS,
) -> DataFrame:
    """Compute nearby competitors, passing trajectories and traffic share for each matching POI."""
    sites = get_poi_locations(pois, keyword)
    locations = materialize(
        sites.groupBy("x", "y").agg(
            F.count("*").alias("weight"), F.min("poi_id").alias("spot")
        )
    )
    competitors = sum_weights_by_owner(
        locations, locations, competitor_radius, {"nearby": ()}, other="spot"
    )
    spatial_index = SpatialBitmaskIndex(locations.select("x", "y"), traffic_radius)
    matches = spatial_index.reached_by(
        materialize(get_track_positions(fixes)), TRAJECTORY_KEYS
    )
    traffic_counts = spatial_index.totals(
        count_distinct_labels(matches, TRAJECTORY_KEYS, "count")
    )

    location_metrics = competitors.join(traffic_counts, ["x", "y"], "left")
    n_trajectories = F.coalesce("count", F.lit(0))
    return sites.join(location_metrics, ["x", "y"]).select(
        "poi_id",
        (F.col("nearby") - 1).alias("n_rivals"),
        F.when(F.col("weight") > 1, 0.0)
        .otherwise(F.col("nearest_other"))
        .alias("nearest_rival"),
        n_trajectories.alias("n_trajectories"),
        (n_trajectories / F.col("nearby")).alias("trade_share"),
    )


def restaurant_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's passing traffic relative to its competitor count within 500 m."""
    return compute_competition_metrics(
        read_table(spark, data_dir, "pois"), read_table(spark, data_dir, "fixes")
    )


RESTAURANT_COMPETITION_SQL = f"""
WITH r AS ({_RESTAURANTS_SQL}),
rivals AS (
    SELECT a.poi_id, count(*) - 1 AS n_rivals,
           sqrt(min({squared("a", "b")}) FILTER (a.poi_id <> b.poi_id)) AS nearest_rival
    FROM r a JOIN r b ON {within_radius_sql("a", "b", 500)} GROUP BY ALL),
trade AS (
    SELECT poi_id, count(DISTINCT (id, oid)) AS n
    FROM r JOIN ({DISTINCT_FIXES_SQL}) f ON {within_radius_sql("r", "f")} GROUP BY ALL)
SELECT poi_id, n_rivals, nearest_rival, coalesce(n, 0) AS n_trajectories,
       n_trajectories / (n_rivals + 1) AS trade_share
FROM rivals LEFT JOIN trade USING (poi_id)
"""
