"""Exploratory queries on stored GPS fixes: data quality, calendar columns, preview and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, DEFAULT_SEED, HOTSPOT_SEASON, SAMPLE_FRACTION
from trailgrid.functions import clock
from trailgrid.functions.geometry import has_valid_position, in_box
from trailgrid.model import FIX_COLUMNS, Box, Season
from trailgrid.operators.cleaning import TRACK_POINTS_SQL, filter_finite_coordinates
from trailgrid.operators.ranking import top_k_rows
from trailgrid.operators.sampling import bernoulli_sample, poisson_sample
from trailgrid.plans.sql_terms import IN_CITY, IN_SEASON, ON_WORKDAY
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table


def compute_quality_by_object(fixes: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Count rows, duplicates, missing values, out-of-bounds fixes and conflicts per object.

    Identical rows are aggregated first, then rolled up by timestamp, trajectory and object, so
    each stage shuffles less data than the previous one.
    """

    def count_rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    has_position = F.coalesce(has_valid_position(), F.lit(False))
    count_columns = ("n_rows", "n_repeats", "n_no_position", "n_no_time", "n_outside")
    has_timestamp_tie = F.col("ts").isNotNull() & (F.col("n_positions") > 1)
    trajectory_stats = materialize(
        fixes.groupBy(*FIX_COLUMNS)
        .count()
        .groupBy("id", "oid", "ts")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") - 1).alias("n_repeats"),
            count_rows_where(~has_position, "n_no_position"),
            count_rows_where(F.col("ts").isNull(), "n_no_time"),
            count_rows_where(has_position & ~in_box(box), "n_outside"),
            F.count_if(has_position).alias("n_positions"),
        )
        .groupBy("id", "oid")
        .agg(
            *sum_columns(*count_columns),
            F.count_if(has_timestamp_tie).alias("n_tied_times"),
        )
    )
    shared_ids = trajectory_stats.groupBy("id").count().filter(F.col("count") > 1)
    return (
        trajectory_stats.join(shared_ids, "id", "left")
        .groupBy("oid")
        .agg(
            *sum_columns(*count_columns, "n_tied_times"),
            F.count("count").alias("n_shared_ids"),
        )
    )


def fix_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each moving object's fixes."""
    return compute_quality_by_object(read_table(spark, data_dir, "fixes"))


FIX_QUALITY_REPORT_SQL = f"""
WITH tied AS (SELECT oid FROM ({TRACK_POINTS_SQL}) GROUP BY oid, id, ts HAVING count(*) > 1),
shared AS (SELECT id FROM fixes GROUP BY id HAVING count(DISTINCT oid) > 1)
SELECT oid, count(*) AS n_rows, count(*) - count(DISTINCT (id, x, y, ts)) AS n_repeats,
       count(*) - count(*) FILTER (isfinite(x) AND isfinite(y)) AS n_no_position,
       count(*) - count(ts) AS n_no_time,
       count(*) FILTER (isfinite(x) AND isfinite(y) AND NOT {IN_CITY}) AS n_outside,
       (SELECT count(*) FROM tied WHERE tied.oid = fixes.oid) AS n_tied_times,
       count(DISTINCT id) FILTER (id IN (SELECT id FROM shared)) AS n_shared_ids
FROM fixes GROUP BY oid
"""


def add_calendar_columns(
    fixes: DataFrame, season: Season = HOTSPOT_SEASON
) -> DataFrame:
    """Add the calendar columns that reports filter and group by; all are null if ``ts`` is null."""
    return fixes.withColumns(
        {
            "day_name": clock.day_name(),
            "date_label": clock.date_label(),
            "month": clock.month_label(),
            "year": clock.year_label(),
            "hour": F.hour("ts"),
            "fix_date": clock.calendar_date(),
            "is_workday": clock.is_workday(),
            "in_season": clock.in_season(season),
        }
    )


def fix_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar labels and flags to every stored fix."""
    return add_calendar_columns(read_table(spark, data_dir, "fixes"))


FIX_CALENDAR_PARTS_SQL = f"""
SELECT *, dayname(ts) AS day_name, strftime(ts, '%d-%m-%Y') AS date_label,
       strftime(ts, '%m') AS month, strftime(ts, '%Y') AS year, hour(ts)::INT AS hour,
       ts::DATE AS fix_date, {ON_WORKDAY} AS is_workday, {IN_SEASON} AS in_season
FROM fixes
"""


def preview_workday_fixes(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the earliest workday fixes with valid coordinates, as a preview of a large table."""
    workday_fixes = filter_finite_coordinates(
        read_table(spark, data_dir, "fixes")
    ).filter(clock.is_workday())
    return top_k_rows(workday_fixes, ["ts", "id", "oid", "x", "y"], limit, "row_no")


PREVIEW_WORKDAY_FIXES_SQL = f"""
SELECT (row_number() OVER (ORDER BY ts, id, oid, x, y))::INT AS row_no, *
FROM fixes WHERE isfinite(x) AND isfinite(y) AND {ON_WORKDAY} QUALIFY row_no <= 100
"""


def sample_bernoulli(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible sample of the fixes without replacement."""
    return bernoulli_sample(read_table(spark, data_dir, "fixes"), fraction, seed)


def sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible sample of the fixes with replacement."""
    return poisson_sample(read_table(spark, data_dir, "fixes"), fraction, seed)
