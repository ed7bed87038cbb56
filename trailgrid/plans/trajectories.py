"""Trajectory summarization, cleaning, segmentation, resampling and simplification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.functions.clock import epoch_seconds, from_epoch_seconds, seconds_between
from trailgrid.functions.geometry import bounding_rect, distance, point
from trailgrid.model import FIX_COLUMNS, FIX_SCHEMA, TRAJECTORY_KEYS
from trailgrid.operators.cleaning import (
    TRACK_POINTS_SQL,
    filter_timestamped_fixes,
    get_track_points,
)
from trailgrid.operators.sequence import SEQUENCE_SQL, fixes_in_sequence, in_sequence
from trailgrid.operators.sessions import TRIP_PAUSE_SECONDS, sessionize_fixes
from trailgrid.operators.simplify import simplify
from trailgrid.operators.stays import find_stays
from trailgrid.sources.folders import publishing
from trailgrid.sources.scratch import scratch_path
from trailgrid.sources.tables import read_table


def summarize_trajectories(fixes: DataFrame) -> DataFrame:
    """Return each trajectory's fix count, time span, bounds, length, longest gap and mean speed."""
    length = F.coalesce(F.sum(distance(point("following."), point())), F.lit(0.0))
    longest_gap = F.coalesce(F.max(seconds_between("ts", "following.ts")), F.lit(0))
    return (
        fixes_in_sequence(fixes)
        .groupBy(*TRAJECTORY_KEYS)
        .agg(
            F.count("*").alias("n_fixes"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            *bounding_rect(),
            length.alias("length_m"),
            longest_gap.alias("max_gap_s"),
        )
        .withColumn(
            "mean_speed",
            F.try_divide("length_m", seconds_between("start_ts", "end_ts")),
        )
    )


def trajectory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every stored trajectory."""
    return summarize_trajectories(read_table(spark, data_dir, "fixes"))


TRAJECTORY_SUMMARY_SQL = f"""
SELECT id, oid, count(*) AS n_fixes, min(ts) AS start_ts, max(ts) AS end_ts,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       coalesce(sum(metres), 0) AS length_m, coalesce(max(seconds), 0) AS max_gap_s,
       sum(metres) / nullif(sum(seconds), 0) AS mean_speed
FROM ({SEQUENCE_SQL}) GROUP BY ALL
"""


def filter_speed_spikes(fixes: DataFrame, max_speed: float = 50.0) -> DataFrame:
    """Drop the track points whose incoming and outgoing speeds both exceed ``max_speed``."""

    def exceeds_max_speed(neighbour: str) -> Column:
        seconds = F.greatest(F.abs(seconds_between("ts", f"{neighbour}.ts")), F.lit(1))
        return distance(point(f"{neighbour}."), point()) > seconds * max_speed

    is_spike = F.coalesce(
        exceeds_max_speed("previous") & exceeds_max_speed("following"), F.lit(False)
    )
    return fixes_in_sequence(fixes).filter(~is_spike).select(*FIX_COLUMNS)


def remove_gps_spikes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove single-point GPS outliers and write the cleaned fixes to Parquet."""
    output = output or scratch_path(spark, "cleaned_fixes")
    with publishing(spark, output) as folder:
        filter_speed_spikes(read_table(spark, data_dir, "fixes")).write.parquet(folder)
    return spark.read.schema(FIX_SCHEMA).parquet(output)


FIXES_WITHOUT_SPIKES_SQL = f"""
SELECT id, oid, x, y, ts
FROM (SELECT *, coalesce(metres > 50 * greatest(seconds, 1), false) AS jumps FROM ({SEQUENCE_SQL}))
QUALIFY NOT (jumps AND lag(jumps, 1, false) OVER (PARTITION BY id, oid ORDER BY seq))
"""


def assign_trips(fixes: DataFrame, max_gap: int = TRIP_PAUSE_SECONDS) -> DataFrame:
    """Sessionize each object's track points, adding a trip number and seconds since trip start."""
    return sessionize_fixes(get_track_points(fixes), max_gap).select(
        *FIX_COLUMNS,
        F.col("session_no").alias("trip_no"),
        seconds_between("session_start", "ts").alias("trip_seconds"),
    )


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each object's fixes into trips at gaps longer than 20 minutes."""
    return assign_trips(read_table(spark, data_dir, "fixes"))


SPLIT_TRIPS_SQL = f"""
WITH flagged AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY oid ORDER BY ts), ts) AS pause,
           coalesce(pause > 1200, true) AS opens
    FROM ({TRACK_POINTS_SQL})),
numbered AS (
    SELECT id, oid, x, y, ts, count(*) FILTER (opens) OVER (PARTITION BY oid ORDER BY ts) AS trip_no
    FROM flagged)
SELECT *, date_diff('second', min(ts) OVER (PARTITION BY oid, trip_no), ts) AS trip_seconds
FROM numbered
"""


def resample_positions(
    fixes: DataFrame, interval: int = 60, max_gap: int = 300
) -> DataFrame:
    """Resample each trajectory at timestamps that are multiples of ``interval`` seconds.

    Positions are linearly interpolated between fixes at most ``max_gap`` seconds apart. Fixes in
    the same second are deduplicated by keeping the one with the smallest x, then y.
    """
    deduplicated_fixes = (
        filter_timestamped_fixes(fixes)
        .groupBy(*TRAJECTORY_KEYS, "ts")
        .agg(F.min(F.struct("x", "y")).alias("position"))
        .select(*TRAJECTORY_KEYS, "ts", "position.*")
    )
    start = F.col("start")
    gap = F.col("gap")
    tick = F.col("tick")
    range_end = F.when(gap <= max_gap, start + gap - 1).otherwise(start)
    first_tick = F.ceil(start / interval) * interval

    def interpolate(axis: str) -> Column:
        current_coord = F.col(axis)
        next_coord = F.col("following")[axis]
        interpolated = (
            current_coord + (next_coord - current_coord) * (tick - start) / gap
        )
        return F.when(tick == start, current_coord).otherwise(interpolated).alias(axis)

    return (
        in_sequence(deduplicated_fixes, fixes)
        .withColumns(
            {"start": epoch_seconds(), "gap": seconds_between("ts", "following.ts")}
        )
        .filter(first_tick <= range_end)
        .withColumn(
            "tick", F.explode(F.sequence(first_tick, range_end, F.lit(interval)))
        )
        .select(
            *TRAJECTORY_KEYS,
            from_epoch_seconds(tick).alias("ts"),
            interpolate("x"),
            interpolate("y"),
            (tick != start).alias("interpolated"),
        )
    )


def resample_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all trajectories to one position per minute, aligned to minute boundaries."""
    return resample_positions(read_table(spark, data_dir, "fixes"))


RESAMPLED_TRAJECTORIES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (id, oid, ts) * FROM ({TRACK_POINTS_SQL}) ORDER BY x, y),
gaps AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(x) OVER w AS next_x, lead(y) OVER w AS next_y
    FROM f WINDOW w AS (PARTITION BY id, oid ORDER BY ts))
SELECT id, oid, ts, x, y, false AS interpolated FROM f WHERE second(ts) = 0
UNION ALL
SELECT id, oid, tick, x + (next_x - x) * part, y + (next_y - y) * part, true
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(ahead) AS tick,
             date_diff('second', ts, tick) / date_diff('second', ts, next_ts) AS part
      FROM gaps, range(1, 6) minutes(ahead))
WHERE tick < next_ts AND date_diff('second', ts, next_ts) <= 300
"""


def stay_points(
    spark: SparkSession, data_dir: str, radius: float = 200.0, min_seconds: int = 1200
) -> DataFrame:
    """Detect stay points, by default periods of at least 20 minutes spent within 200 m."""
    return find_stays(read_table(spark, data_dir, "fixes"), radius, min_seconds)


def simplify_trajectories(
    spark: SparkSession, data_dir: str, tolerance: float = 25.0
) -> DataFrame:
    """Simplify each trajectory, keeping it within ``tolerance`` metres of every original fix."""
    return simplify(read_table(spark, data_dir, "fixes"), tolerance)
