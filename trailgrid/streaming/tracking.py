"""Object and trajectory tracking jobs, where late fixes can revise earlier results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX
from trailgrid.functions.clock import month_index, period_index, seconds_between
from trailgrid.functions.geometry import bounding_rect, in_box, rect_from_columns
from trailgrid.model import FIX_COLUMNS, Box
from trailgrid.operators.cleaning import TRACK_POINTS_SQL, filter_timestamped_fixes
from trailgrid.operators.sessions import TRIP_PAUSE_SECONDS, sessionize_spans
from trailgrid.plans.quadrants import TRAJECTORY_ENDPOINTS_SQL, get_trajectory_endpoints
from trailgrid.plans.sql_terms import IN_CITY
from trailgrid.plans.trajectories import SPLIT_TRIPS_SQL
from trailgrid.sources.keyed_table import KeyedTable
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import filter_by_ids, stream_table
from trailgrid.streaming.history import DeduplicationStore
from trailgrid.streaming.job import StreamJob, UpsertJob


class LatestPositions(UpsertJob):
    """Maintains each object's latest fix and whether it lies in ``box``."""

    schema = (
        "oid bigint, id bigint, x double, y double, ts timestamp_ntz, in_city boolean"
    )
    key = ("oid",)

    def __init__(self, spark: SparkSession, path: str, box: Box = CITY_BOX):
        super().__init__(spark, path)
        self._box = box

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_fixes = (
            filter_timestamped_fixes(stream)
            .groupBy("oid")
            .agg(F.max(F.struct("ts", "id", "x", "y")).alias("fix"))
        )
        return latest_fixes.select("oid", "fix.*").withColumn(
            "in_city", in_box(self._box)
        )


def stream_latest_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each object's last known position."""
    job = LatestPositions(spark, output or scratch_path(spark, "latest_positions"))
    return job.catch_up(stream_table(spark, data_dir, "fixes"))


LATEST_POSITIONS_SQL = f"""
SELECT DISTINCT ON (oid) oid, id, x, y, ts, {IN_CITY} AS in_city
FROM ({TRACK_POINTS_SQL}) ORDER BY ts DESC, id DESC, x DESC, y DESC
"""


class QuadrantFlows(StreamJob):
    """Maintains trajectory counts for each pair of start and end quadrants of ``box``.

    When a trajectory's endpoints change, its old pair is retracted and its new pair is counted.
    """

    _PAIR = ("start_quadrant", "end_quadrant")

    def __init__(self, spark: SparkSession, path: str, box: Box = CITY_BOX):
        super().__init__(spark, path)
        self._box = box
        schema = "id bigint, start_quadrant int, end_quadrant int"
        self._pairs = KeyedTable(spark, f"{path}/pairs", schema, ["id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_trajectory_endpoints(stream, self._box).select("id", *self._PAIR)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updated_pairs = materialize(batch)
        if batch_id not in self._pairs.ledger.entries():
            self._pairs.update(batch_id, updated_pairs)

        counts = updated_pairs.select(*self._PAIR, F.lit(1).alias("n"))
        if batch_id:
            old_pairs = self._pairs.read(
                batch_id, narrow=lambda df: filter_by_ids(df, updated_pairs, "id")
            )
            counts = counts.union(old_pairs.select(*self._PAIR, F.lit(-1))).union(
                self.result()
            )
        flows = counts.groupBy(*self._PAIR).agg(F.sum("n").alias("n"))
        self.ledger.commit(batch_id, flows=flows.filter(F.col("n") > 0))

    def result(self) -> DataFrame:
        return self.ledger.latest("flows")


def stream_quadrant_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain trajectory counts by start and end quadrant as new fixes arrive."""
    job = QuadrantFlows(spark, output or scratch_path(spark, "quadrant_flows"))
    return job.catch_up(stream_table(spark, data_dir, "fixes"))


QUADRANT_FLOWS_SQL = f"""
SELECT start_quadrant, end_quadrant, count(*) AS n FROM ({TRAJECTORY_ENDPOINTS_SQL}) GROUP BY ALL
"""


class TripSessions(UpsertJob):
    """Maintains each object's trips, replacing those that a late fix extends or merges.

    Spark's session windows would need a watermark or a rewrite of all trips in every batch.
    Instead, new fixes are pre-aggregated by period and merged only with the trips within
    ``max_gap_seconds`` of their time range.
    """

    schema = (
        "oid bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_fixes bigint, "
        "min_x double, max_x double, min_y double, max_y double"
    )
    key = ("oid", "start_ts")

    def __init__(
        self, spark: SparkSession, path: str, max_gap_seconds: int = TRIP_PAUSE_SECONDS
    ):
        super().__init__(spark, path)
        self._max_pause = max_gap_seconds
        self._history = DeduplicationStore(
            spark, f"{path}/history", "id", month_index()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped_fixes(stream).select(*FIX_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spans = materialize(
            self._history.add(batch, batch_id)
            .groupBy("oid", period_index(self._max_pause).alias("period"))
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                F.count("*").alias("n_fixes"),
                *bounding_rect(),
            )
            .drop("period")
        )
        time_ranges = spans.groupBy("oid").agg(
            F.min("start_ts").alias("since"), F.max("end_ts").alias("until")
        )
        affected_trips = (
            self.table.read(narrow=lambda df: filter_by_ids(df, spans, "oid"))
            .join(time_ranges, "oid")
            .filter(seconds_between("end_ts", "since") <= self._max_pause)
            .filter(seconds_between("until", "start_ts") <= self._max_pause)
            .select(*spans.columns)
        )
        trips = (
            sessionize_spans(spans.union(affected_trips), self._max_pause)
            .groupBy("oid", "session_no")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("n_fixes").alias("n_fixes"),
                *bounding_rect(rect_from_columns()),
            )
        )
        self.table.update(batch_id, trips, remove=affected_trips)


def stream_trip_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize streaming fixes into trips for each object."""
    job = TripSessions(spark, output or scratch_path(spark, "trips"))
    return job.catch_up(stream_table(spark, data_dir, "fixes"))


TRIP_SESSIONS_SQL = f"""
SELECT oid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM ({SPLIT_TRIPS_SQL}) GROUP BY oid, trip_no
"""
