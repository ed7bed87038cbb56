"""Traffic by time of day and by grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.city import CITY_CENTRE
from trailgrid.functions.clock import calendar_date, is_workday, seconds_between
from trailgrid.functions.geometry import cell, in_circle, point
from trailgrid.model import TRAJECTORY_KEYS, Circle
from trailgrid.operators.cleaning import TRACK_POINTS_SQL, filter_timestamped_fixes
from trailgrid.operators.sequence import SEQUENCE_SQL, ends, compute_steps
from trailgrid.plans.sql_terms import IN_CENTRE, ON_WORKDAY, cell_columns_sql
from trailgrid.sources.lines import USABLE_FIX_LINES_SQL, parse_fixes
from trailgrid.sources.tables import read_table

# Travel step thresholds that exclude recording gaps, stationary periods and GPS jumps.
MAX_STEP_SECONDS = 300
MIN_TRAVEL_SPEED, MAX_TRAVEL_SPEED = 0.5, 50.0


def count_trajectories_per_hour(
    fixes: DataFrame, circle: Circle = CITY_CENTRE
) -> DataFrame:
    """Count the distinct trajectories in ``circle`` per hour of day, across all workdays.

    ``mean_n`` is the mean over the hours that have traffic.
    """
    hourly_counts = (
        fixes.filter(in_circle(circle) & is_workday())
        .groupBy(F.hour("ts").alias("hour"))
        .agg(F.count_distinct(*TRAJECTORY_KEYS).alias("n"))
    )
    global_window = (
        Window.partitionBy()
    )  # At most 24 rows, so a single partition is safe.
    return hourly_counts.withColumn("mean_n", F.avg("n").over(global_window)).orderBy(
        "hour"
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trajectories near the city centre in each workday hour, from the raw lines."""
    return count_trajectories_per_hour(
        parse_fixes(read_table(spark, data_dir, "fix_lines"))
    )


HOURLY_TRAFFIC_SQL = f"""
SELECT hour(ts)::INT AS hour, count(DISTINCT (id, oid)) AS n, avg(n) OVER () AS mean_n
FROM ({USABLE_FIX_LINES_SQL}) WHERE {ON_WORKDAY} AND {IN_CENTRE} GROUP BY 1
"""


def compute_workday_profile(
    fixes: DataFrame, circle: Circle = CITY_CENTRE
) -> DataFrame:
    """Compute the mean and peak workday trajectory counts in ``circle`` for each of the 24 hours.

    The mean is over all workdays with at least one fix, including fixes outside ``circle``.
    """
    workday_fixes = (
        filter_timestamped_fixes(fixes)
        .filter(is_workday())
        .withColumn("day", calendar_date())
    )
    n_days = workday_fixes.agg(F.count_distinct("day")).scalar()
    peak_sort_key = F.struct((-F.col("n")).alias("minus_n"), "day")
    hourly_stats = (
        workday_fixes.filter(in_circle(circle))
        .groupBy("day", F.hour("ts").alias("hour"))
        .agg(F.count_distinct(*TRAJECTORY_KEYS).alias("n"))
        .groupBy("hour")
        .agg(
            F.sum("n").alias("n_total"),
            F.max("n").alias("peak_n"),
            F.min_by("day", peak_sort_key).alias("peak_date"),
        )
    )
    hours = fixes.sparkSession.range(24, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    mean_per_day = F.try_divide("n_total", n_days).alias("mean_per_day")
    return (
        hours.join(hourly_stats, "hour", "left")
        .fillna(0, ["n_total", "peak_n"])
        .select("hour", "n_total", mean_per_day, "peak_n", "peak_date")
    )


def workday_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak hourly workday traffic near the city centre."""
    return compute_workday_profile(read_table(spark, data_dir, "fixes"))


WORKDAY_TRAFFIC_PROFILE_SQL = f"""
WITH f AS (
    SELECT *, ts::DATE AS day, hour(ts) AS hour FROM ({TRACK_POINTS_SQL}) WHERE {ON_WORKDAY}),
counts AS (SELECT day, hour, count(DISTINCT (id, oid)) AS n FROM f WHERE {IN_CENTRE} GROUP BY ALL)
SELECT hour::INT AS hour, coalesce(sum(n), 0)::BIGINT AS n_total,
       n_total / (SELECT nullif(count(DISTINCT day), 0) FROM f) AS mean_per_day,
       coalesce(max(n), 0) AS peak_n, first(day ORDER BY n DESC, day) AS peak_date
FROM range(24) hours(hour) LEFT JOIN counts USING (hour) GROUP BY 1
"""


def origin_destination_matrix(fixes: DataFrame, cell_size: float = 1000.0) -> DataFrame:
    """Count trajectories by origin and destination cell, separately for workdays and weekends."""
    flows = (
        ends(filter_timestamped_fixes(fixes))
        .groupBy(
            is_workday("first.ts").alias("is_workday"),
            *cell(cell_size, point("first."), "from_"),
            *cell(cell_size, point("last."), "to_"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(seconds_between("first.ts", "last.ts")).alias("mean_seconds"),
        )
    )
    origin_window = Window.partitionBy("is_workday", "from_x", "from_y")
    return flows.withColumn("origin_share", F.col("n") / F.sum("n").over(origin_window))


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix between 1 km cells."""
    return origin_destination_matrix(read_table(spark, data_dir, "fixes"))


CELL_FLOWS_SQL = f"""
WITH s AS (SELECT *, {cell_columns_sql(1000)}, {ON_WORKDAY} AS is_workday FROM ({SEQUENCE_SQL}))
SELECT *, n / sum(n) OVER (PARTITION BY is_workday, from_x, from_y) AS origin_share
FROM (SELECT a.is_workday, a.cell_x AS from_x, a.cell_y AS from_y, b.cell_x AS to_x,
             b.cell_y AS to_y, count(*) AS n, avg(date_diff('second', a.ts, b.ts)) AS mean_seconds
      FROM s a JOIN s b USING (id, oid) WHERE a.seq = 1 AND b.next_ts IS NULL GROUP BY ALL)
"""


def travel_steps(fixes: DataFrame) -> DataFrame:
    """Return the steps between consecutive fixes that meet the duration and speed thresholds."""
    speed = F.try_divide("metres", "seconds")
    return compute_steps(fixes).filter(
        F.col("seconds").between(1, MAX_STEP_SECONDS)
        & speed.between(MIN_TRAVEL_SPEED, MAX_TRAVEL_SPEED)
    )


def speeds_by_cell(fixes: DataFrame, cell_size: float = 500.0) -> DataFrame:
    """Compute workday travel speed per cell and hour, and its ratio to the cell's all-day speed."""
    hourly_totals = (
        travel_steps(fixes)
        .filter(is_workday())
        .groupBy(*cell(cell_size), F.hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("n_steps"),
            F.sum("metres").alias("metres"),
            F.sum("seconds").alias("seconds"),
        )
    )
    cell_window = Window.partitionBy("cell_x", "cell_y")
    speed = F.col("metres") / F.col("seconds")
    day_speed = F.sum("metres").over(cell_window) / F.sum("seconds").over(cell_window)
    hourly_speeds = hourly_totals.withColumns(
        {"speed": speed, "speed_ratio": speed / day_speed}
    )
    return hourly_speeds.drop("metres", "seconds")


def cell_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as the hourly workday speed in each 500 m cell."""
    return speeds_by_cell(read_table(spark, data_dir, "fixes"))


CELL_SPEED_PROFILE_SQL = f"""
WITH s AS (
    SELECT {cell_columns_sql(500)}, hour(ts)::INT AS hour, metres, seconds FROM ({SEQUENCE_SQL})
    WHERE seconds BETWEEN 1 AND 300 AND metres / seconds BETWEEN 0.5 AND 50 AND {ON_WORKDAY}),
days AS (SELECT cell_x, cell_y, sum(metres) / sum(seconds) AS day_speed FROM s GROUP BY ALL)
SELECT cell_x, cell_y, hour, count(*) AS n_steps, sum(metres) / sum(seconds) AS speed,
       speed / min(day_speed) AS speed_ratio
FROM s JOIN days USING (cell_x, cell_y) GROUP BY 1, 2, 3
"""


def detect_crowd_surges(
    fixes: DataFrame,
    cell_size: float = 500.0,
    baseline_days: int = 28,
    factor: float = 5,
    min_objects: int = 3,
) -> DataFrame:
    """Find the dates on which a cell's object count is at least ``factor`` times its baseline.

    The baseline is the rolling mean of daily distinct objects over the previous ``baseline_days``
    days. Counts below ``min_objects`` are not reported.
    """
    daily_counts = (
        filter_timestamped_fixes(fixes)
        .groupBy(*cell(cell_size), calendar_date().alias("surge_date"))
        .agg(F.count_distinct("oid").alias("n_objects"))
    )
    cell_window = Window.partitionBy("cell_x", "cell_y").orderBy(
        F.unix_date("surge_date")
    )
    rolling_sum = F.coalesce(
        F.sum("n_objects").over(cell_window.rangeBetween(-baseline_days, -1)), F.lit(0)
    )
    n_objects = F.col("n_objects")
    return (
        daily_counts.withColumn("before", rolling_sum)
        .filter(
            (n_objects >= min_objects)
            & (n_objects * baseline_days >= F.col("before") * factor)
        )
        .select(
            *daily_counts.columns, (F.col("before") / baseline_days).alias("baseline")
        )
    )


def crowd_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect surges in daily object count per 500 m cell against a trailing four-week baseline."""
    return detect_crowd_surges(read_table(spark, data_dir, "fixes"))


CROWD_SURGES_SQL = f"""
WITH daily AS (
    SELECT {cell_columns_sql(500)}, ts::DATE AS surge_date, count(DISTINCT oid) AS n_objects
    FROM ({TRACK_POINTS_SQL}) GROUP BY ALL)
SELECT a.*, coalesce(sum(b.n_objects), 0) / 28 AS baseline
FROM daily a LEFT JOIN daily b
  ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y AND a.surge_date - b.surge_date BETWEEN 1 AND 28
GROUP BY ALL HAVING a.n_objects >= 3 AND 28 * a.n_objects >= 5 * coalesce(sum(b.n_objects), 0)
"""
