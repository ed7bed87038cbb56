"""Mobility patterns: per-object mobility profiles and trajectory similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.functions.clock import calendar_date
from trailgrid.functions.geometry import cell, cell_id
from trailgrid.model import TRAJECTORY_KEYS
from trailgrid.operators.cleaning import (
    DISTINCT_FIXES_SQL,
    TRACK_POINTS_SQL,
    filter_finite_coordinates,
    filter_timestamped_fixes,
    get_track_points,
)
from trailgrid.operators.similarity import find_similar_sets
from trailgrid.plans.sql_terms import cell_columns_sql
from trailgrid.sources.tables import read_table


def build_mobility_profiles(fixes: DataFrame, cell_size: float = 500.0) -> DataFrame:
    """Compute each object's activity metrics, radius of gyration and cell entropy in bits."""
    cell_stats = (
        get_track_points(fixes)
        .groupBy("oid", *cell(cell_size))
        .count()
        .groupBy("oid")
        .agg(F.count("*").alias("n_cells"), _entropy(F.col("count")).alias("entropy"))
    )
    gyration_radius = F.sqrt(F.var_pop("x") + F.var_pop("y")).alias("gyration_m")
    gyration_stats = get_track_points(fixes).groupBy("oid").agg(gyration_radius)
    trajectory_counts = (
        filter_timestamped_fixes(fixes)
        .groupBy("oid")
        .agg(F.count_distinct("id").alias("n_trajectories"))
    )

    day_rank = F.row_number().over(Window.partitionBy("oid").orderBy("day"))
    activity_stats = (
        filter_timestamped_fixes(fixes)
        .select("oid", F.unix_date(calendar_date()).alias("day"))
        .distinct()
        .withColumn("streak", F.col("day") - day_rank)
        .groupBy("oid", "streak")
        .count()
        .groupBy("oid")
        .agg(F.sum("count").alias("n_days"), F.max("count").alias("longest_streak"))
    )
    return (
        trajectory_counts.join(activity_stats, "oid")
        .join(cell_stats, "oid")
        .join(gyration_stats, "oid")
        .select(
            "oid",
            "n_trajectories",
            "n_days",
            "n_cells",
            "longest_streak",
            "gyration_m",
            "entropy",
        )
    )


def _entropy(count: Column) -> Column:
    """Return an aggregate expression for the Shannon entropy of frequency counts, in bits."""
    entropy_bits = F.log2(F.sum(count)) - F.sum(count * F.log2(count)) / F.sum(count)
    return F.when(F.count("*") > 1, entropy_bits).otherwise(0.0)


def object_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each object's activity, spatial range and predictability."""
    return build_mobility_profiles(read_table(spark, data_dir, "fixes"))


OBJECT_MOBILITY_SQL = f"""
WITH f AS (
    SELECT *, ts::DATE AS day, {cell_columns_sql(500)},
           x - favg(x) OVER w AS dx, y - favg(y) OVER w AS dy, count(*) OVER w AS n
    FROM ({TRACK_POINTS_SQL}) WINDOW w AS (PARTITION BY oid)),
shares AS (SELECT oid, count(*) / n AS p FROM f GROUP BY oid, n, cell_x, cell_y),
streaks AS (
    SELECT oid, count(DISTINCT day) AS days
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY oid ORDER BY day))::INT AS streak FROM f)
    GROUP BY oid, streak)
SELECT oid, count(DISTINCT id) AS n_trajectories, count(DISTINCT day) AS n_days,
       count(DISTINCT (cell_x, cell_y)) AS n_cells,
       (SELECT max(days) FROM streaks WHERE oid = f.oid) AS longest_streak,
       sqrt(avg(dx * dx + dy * dy)) AS gyration_m,
       (SELECT sum(-p * log2(p)) FROM shares WHERE oid = f.oid) AS entropy
FROM f GROUP BY oid
"""


def find_similar_route_pairs(
    fixes: DataFrame,
    cell_size: float = 500.0,
    threshold: float = 0.75,
    min_cells: int = 5,
) -> DataFrame:
    """Return trajectory pairs whose sets of visited cells meet the Jaccard ``threshold``."""
    visited_cells = filter_finite_coordinates(fixes).select(
        F.struct(*TRAJECTORY_KEYS).alias("owner"), cell_id(cell_size).alias("token")
    )
    return find_similar_sets(visited_cells.distinct(), threshold, min_cells).select(
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for side in "ab"
            for name in TRAJECTORY_KEYS
        ),
        "n_shared",
        "similarity",
    )


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trajectories that visit nearly the same grid cells, such as repeated commutes."""
    return find_similar_route_pairs(read_table(spark, data_dir, "fixes"))


SIMILAR_ROUTES_SQL = f"""
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY id, oid) AS size
    FROM (SELECT DISTINCT id, oid, {cell_columns_sql(500)} FROM ({DISTINCT_FIXES_SQL}))
    QUALIFY size >= 5)
SELECT a.id AS id_a, a.oid AS oid_a, b.id AS id_b, b.oid AS oid_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM cells a JOIN cells b USING (cell_x, cell_y) WHERE (a.id, a.oid) < (b.id, b.oid)
GROUP BY 1, 2, 3, 4, a.size, b.size HAVING similarity >= 0.75
"""
