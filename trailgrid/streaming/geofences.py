"""Detection of trajectories entering and leaving circular geofences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.functions.geometry import point, within_distance
from trailgrid.model import FIX_COLUMNS, FIX_ORDER, TRAJECTORY_KEYS
from trailgrid.operators.cleaning import filter_timestamped_fixes
from trailgrid.operators.ranges import join_points_to_circles
from trailgrid.operators.sequence import SEQUENCE_SQL, ends, fixes_in_sequence
from trailgrid.plans.areas import VALID_FENCES_SQL
from trailgrid.plans.sql_terms import squared
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table, filter_by_ids, stream_table
from trailgrid.streaming.history import DeduplicationStore
from trailgrid.streaming.job import UpsertJob

# Lookups need whole trajectories, so the history is partitioned by ID range. IDs are assigned
# sequentially.
ID_RANGE_BITS, ID_RANGES = 20, 1024


def detect_geofence_events(fixes: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the first fix after each time a trajectory enters or leaves a geofence."""

    def is_inside(neighbour: str) -> Column:
        return within_distance(
            point(f"{neighbour}."), point("circle."), F.col("circle.radius")
        )

    is_enter = F.col("event_kind") == "enter"
    was_outside = ~F.coalesce(is_inside("previous"), F.lit(False))
    event_columns = {
        name: F.when(is_enter, F.col(name)).otherwise(F.col("following")[name])
        for name in FIX_ORDER
    }
    return (
        join_points_to_circles(fences, fixes_in_sequence(fixes), "fence_id")
        .withColumn("event_kind", F.explode(F.lit(["enter", "leave"])))
        .filter(F.when(is_enter, was_outside).otherwise(~is_inside("following")))
        .withColumns(event_columns)
        .select("fence_id", *FIX_COLUMNS, "event_kind")
    )


class GeofenceEvents(UpsertJob):
    """Maintains the result of :func:`detect_geofence_events` for an out-of-order stream of fixes.

    A late fix can add, move or remove events, but none before its own timestamp. Each trajectory's
    events are therefore recomputed from its earliest new fix onwards. For in-order data, that
    covers only the new fixes.
    """

    schema = (
        "fence_id bigint, id bigint, oid bigint, x double, y double, ts timestamp_ntz, "
        "event_kind string"
    )
    key = ("fence_id", *FIX_COLUMNS)

    def __init__(self, path: str, fences: DataFrame):
        super().__init__(fences.sparkSession, path)
        self._fences = fences
        id_range = F.pmod(F.shiftright("id", ID_RANGE_BITS), F.lit(ID_RANGES))
        self._history = DeduplicationStore(
            self.spark, f"{path}/history", "id", id_range
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped_fixes(stream).select(*FIX_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_fixes = self._history.add(batch, batch_id)
        if not batch_id:
            self.table.update(batch_id, detect_geofence_events(new_fixes, self._fences))
            return

        changed_trajectories = materialize(
            new_fixes.groupBy(*TRAJECTORY_KEYS).agg(F.min("ts").alias("since"))
        )
        is_affected = F.col("ts") >= F.col("since")

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(changed_trajectories, list(TRAJECTORY_KEYS)).filter(
                is_affected
            )

        stored_fixes = self._history.related(changed_trajectories).join(
            changed_trajectories, list(TRAJECTORY_KEYS)
        )
        preceding_fixes = ends(stored_fixes.filter(~is_affected)).select(
            *TRAJECTORY_KEYS, "last.*"
        )
        points = materialize(
            stored_fixes.filter(is_affected).drop("since").unionByName(preceding_fixes)
        )
        stale_events = self.table.read(
            narrow=lambda df: filter_affected(
                filter_by_ids(df, changed_trajectories, "id")
            )
        )
        self.table.update(
            batch_id,
            filter_affected(detect_geofence_events(points, self._fences)),
            remove=stale_events,
        )


def stream_geofence_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event each time a moving object enters or leaves a geofence."""
    fences = read_table(spark, data_dir, "geofences")
    job = GeofenceEvents(output or scratch_path(spark, "geofence_events"), fences)
    return job.catch_up(stream_table(spark, data_dir, "fixes"))


GEOFENCE_EVENTS_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
inside AS (
    SELECT fence_id, id, oid, seq
    FROM ({VALID_FENCES_SQL}) g JOIN s ON {squared("s", "g")} <= radius * radius),
was_inside AS (SELECT fence_id, id, oid, seq + 1 AS seq FROM inside)
SELECT fence_id, id, oid, x, y, ts, event_kind
FROM (SELECT *, 'enter' AS event_kind FROM (FROM inside EXCEPT FROM was_inside)
      UNION ALL SELECT *, 'leave' FROM (FROM was_inside EXCEPT FROM inside))
JOIN s USING (id, oid, seq)
"""
