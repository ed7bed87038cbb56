"""Streaming traffic counts by location. Deduplicating first makes the distinct counts exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_CENTRE, NEAR_RADIUS
from trailgrid.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    is_workday,
    month_index,
    month_start,
    period_index,
    period_start,
)
from trailgrid.functions.geometry import cell, in_circle
from trailgrid.model import FIX_COLUMNS, Circle
from trailgrid.operators.cleaning import (
    DISTINCT_POIS_SQL,
    TRACK_POINTS_SQL,
    get_poi_locations,
    get_distinct_poi_positions,
    filter_timestamped_fixes,
)
from trailgrid.operators.neighbourhood import sum_weights_within_radius
from trailgrid.plans.sql_terms import (
    IN_CENTRE,
    ON_WORKDAY,
    cell_columns_sql,
    within_radius_sql,
)
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table, stream_table
from trailgrid.streaming.history import DeduplicationStore
from trailgrid.streaming.job import UpsertJob


class HourlyTraffic(UpsertJob):
    """Maintains hourly counts of distinct trajectories and objects in ``circle`` on workdays."""

    schema = "hour_start timestamp_ntz, n_trajectories bigint, n_objects bigint"
    key = ("hour_start",)

    def __init__(self, spark: SparkSession, path: str, circle: Circle = CITY_CENTRE):
        super().__init__(spark, path)
        self._circle = circle

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Emit two rows per fix: one counts its trajectory, and one with a null id its object.
        exploded_id = F.explode(F.array("id", F.lit(None))).alias("id")
        return (
            stream.filter(in_circle(self._circle) & is_workday())
            .select(period_start(3600).alias("hour_start"), "oid", exploded_id)
            .dropDuplicates()
            .groupBy("hour_start")
            .agg(
                F.count("id").alias("n_trajectories"),
                F.count_if(F.col("id").isNull()).alias("n_objects"),
            )
        )


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly workday counts of trajectories and objects near the city centre."""
    job = HourlyTraffic(spark, output or scratch_path(spark, "hourly_traffic"))
    return job.catch_up(stream_table(spark, data_dir, "fixes"))


HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT (id, oid)) AS n_trajectories,
       count(DISTINCT oid) AS n_objects
FROM fixes WHERE {IN_CENTRE} AND {ON_WORKDAY} GROUP BY ALL
"""


class CrowdAlerts(UpsertJob):
    """Maintains one alert per cell and sliding window with at least ``min_objects`` objects.

    A window spans ``window_steps`` steps of ``step_seconds`` each. Few windows trigger alerts, so
    they are not held in streaming state. Instead, the job stores the objects seen in each cell and
    step, and recomputes only the windows affected by a batch.
    """

    schema = (
        "window_start timestamp_ntz, cell_x bigint, cell_y bigint, n_objects bigint"
    )
    key = ("window_start", "cell_x", "cell_y")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_objects: int = 3,
        cell_size: float = 500.0,
        step_seconds: int = 300,
        window_steps: int = 3,
    ):
        super().__init__(spark, path)
        self._min_objects = min_objects
        self._cell_size = cell_size
        self._step_seconds = step_seconds
        self._window_steps = window_steps
        month = month_index(from_epoch_seconds(F.col("step") * step_seconds))
        self._history = DeduplicationStore(spark, f"{path}/history", "step", month)

    def prepare(self, stream: DataFrame) -> DataFrame:
        step = period_index(self._step_seconds).alias("step")
        return filter_timestamped_fixes(stream).select(
            step, *cell(self._cell_size), "oid"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_visits = self._history.add(batch, batch_id)

        def explode_steps(
            visits: DataFrame, preceding: int, following: int
        ) -> DataFrame:
            step = F.col("step")
            return visits.withColumn(
                "step", F.explode(F.sequence(step - preceding, step + following))
            )

        window_keys = ["step", "cell_x", "cell_y"]
        overlap = self._window_steps - 1
        windowed_visits = explode_steps(new_visits, overlap, 0)
        if batch_id:
            related_visits = self._history.related(
                explode_steps(new_visits, overlap, overlap)
            )
            windowed_visits = explode_steps(related_visits, overlap, 0).join(
                windowed_visits, window_keys, "semi"
            )
        alerts = (
            windowed_visits.groupBy(*window_keys)
            .agg(F.count_distinct("oid").alias("n_objects"))
            .filter(F.col("n_objects") >= self._min_objects)
            .withColumn(
                "window_start", from_epoch_seconds(F.col("step") * self._step_seconds)
            )
        )
        self.table.update(batch_id, alerts)


def stream_crowd_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when at least three objects visit one 500 m cell in a 15-minute window."""
    job = CrowdAlerts(spark, output or scratch_path(spark, "crowd_alerts"))
    return job.catch_up(stream_table(spark, data_dir, "fixes"))


CROWD_ALERTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start, {cell_columns_sql(500)},
       count(DISTINCT oid) AS n_objects
FROM ({TRACK_POINTS_SQL}), range(0, 15, 5) offsets(back) GROUP BY ALL HAVING n_objects >= 3
"""


class LivePopularity(UpsertJob):
    """Maintains the monthly count and latest timestamp of distinct workday fixes near each POI."""

    schema = "poi_id bigint, month date, n_fixes bigint, last_ts timestamp_ntz"
    key = ("poi_id", "month")

    def __init__(self, path: str, pois: DataFrame, radius: float = NEAR_RADIUS):
        super().__init__(pois.sparkSession, path)
        self._sites = materialize(get_poi_locations(pois))
        self._spots = materialize(get_distinct_poi_positions(self._sites))
        self._radius = radius
        self._history = DeduplicationStore(
            self.spark, f"{path}/history", "id", month_index()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_timestamped_fixes(stream).filter(is_workday()).select(*FIX_COLUMNS)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.sum("n_fixes").alias("n_fixes"),
            F.max("last_ts").alias("last_ts"),
        ]
        # Weights must be positive, so measure times from one second before their month starts.
        base_seconds = epoch_seconds(F.col("month").cast("timestamp_ntz")) - 1
        visits = materialize(
            self._history.add(batch, batch_id)
            .groupBy("x", "y", month_start().alias("month"))
            .agg(F.count("*").alias("weight"), F.max(epoch_seconds()).alias("latest"))
            .withColumn("latest", F.col("latest") - base_seconds)
        )
        nearby_counts = sum_weights_within_radius(
            self._spots, visits, self._radius, by=["month"], maxima=["latest"]
        )
        deltas = materialize(
            nearby_counts.withColumnRenamed("nearby", "n_fixes")
            .join(self._sites, ["x", "y"])
            .withColumn("last_ts", from_epoch_seconds(base_seconds + F.col("latest")))
            .drop("x", "y", "latest")
        )
        existing_totals = self.table.read(
            narrow=lambda df: df.join(deltas, list(self.key), "semi")
        )
        self.table.update(
            batch_id,
            deltas.unionByName(existing_totals).groupBy(*self.key).agg(*agg_exprs),
        )


def stream_poi_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join streaming fixes to the stored POIs and maintain monthly traffic counts per POI."""
    pois = read_table(spark, data_dir, "pois")
    job = LivePopularity(output or scratch_path(spark, "popularity"), pois)
    return job.catch_up(stream_table(spark, data_dir, "fixes"))


LIVE_POPULARITY_SQL = f"""
SELECT poi_id, date_trunc('month', ts)::DATE AS month, count(*) AS n_fixes, max(ts) AS last_ts
FROM ({DISTINCT_POIS_SQL}) p JOIN ({TRACK_POINTS_SQL} AND {ON_WORKDAY}) f ON {within_radius_sql("p", "f")}
GROUP BY ALL
"""
