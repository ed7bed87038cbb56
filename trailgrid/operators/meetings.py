"""Meeting detection: find fixes of two objects that are close in both space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgrid.functions.clock import epoch_seconds
from trailgrid.functions.geometry import distance, point, within_distance
from trailgrid.model import require_positive
from trailgrid.operators.cleaning import TRACK_POINTS_SQL, aggregate_by_position
from trailgrid.operators.grid import NARROW_CELL_RADII, WIDE_CELL_RADII, plan_grid_join
from trailgrid.operators.skew import BalancedJoin
from trailgrid.sources.scratch import materialize

MAX_MEETING_SECONDS = 60

_MAX_WIDE_PAIRS_PER_ROW = 150


def aggregate_observations(points: DataFrame) -> DataFrame:
    """Aggregate track points to ``x, y, oid, second, weight`` across each object's trajectories."""
    return materialize(
        aggregate_by_position(points, "oid", epoch_seconds().alias("second"))
    )


def find_meetings(
    observations: DataFrame, radius: float, max_seconds: int
) -> DataFrame:
    """Find pairs of observations of different objects within ``radius`` and ``max_seconds``.

    ``observations`` comes from :func:`aggregate_observations`. The result has ``oid_a < oid_b``,
    the later ``second``, the ``distance``, and ``weight``, the number of fix pairs the row
    represents. The join key includes a time bucket, so observations at the same busy location are
    compared only if they are at most minutes apart. Each object's observations are collected into
    one array per join key, so those of the same object, such as a fleet parked in its depot, are
    never paired with each other.
    """
    require_positive("max_seconds", max_seconds)
    second = F.col("second")
    earlier_df = observations.toDF(
        *(f"earlier_{name}" for name in observations.columns)
    )
    earlier_second = F.col("earlier_second")

    def plan_at_scale(scale: int) -> BalancedJoin:
        bucket_seconds = scale * max_seconds
        time_buckets = F.sequence(
            F.floor(earlier_second / bucket_seconds),
            F.floor((earlier_second + max_seconds) / bucket_seconds),
        )
        left = earlier_df.withColumn("period", F.explode(time_buckets))
        right = observations.withColumn("period", F.floor(second / bucket_seconds))
        return plan_grid_join(
            left, right, radius, ["period"], "earlier_", cell_radii=scale
        )

    # Wide cells and time buckets cut replication to a third, which is faster unless they are dense.
    join = plan_at_scale(WIDE_CELL_RADII)
    if join.pairs_per_row > _MAX_WIDE_PAIRS_PER_ROW:
        join = plan_at_scale(NARROW_CELL_RADII)

    def collect_by_object(df: DataFrame, prefix: str) -> DataFrame:
        """Collect one array per join key and object. The plan's rows-per-key limit bounds its size."""
        observation = F.struct(
            *(prefix + name for name in ("x", "y", "second", "weight"))
        )
        grouped = join.partitioned(df).groupBy(*join.keys, f"{prefix}oid")
        return grouped.agg(F.collect_list(observation).alias(f"{prefix}members"))

    time_delta = second - earlier_second
    earlier_oid = F.col("earlier_oid")
    later_oid = F.col("oid")
    is_ordered = (time_delta > 0) | ((time_delta == 0) & (earlier_oid < later_oid))
    return (
        collect_by_object(join.left, "earlier_")
        .hint("merge")
        .join(collect_by_object(join.right, ""), join.keys)
        .filter(earlier_oid != later_oid)
        .select(earlier_oid, later_oid, F.inline("earlier_members"), "members")
        .select("*", F.inline("members"))
        .filter(
            is_ordered
            & (time_delta <= max_seconds)
            & within_distance(point("earlier_"), point(), radius)
        )
        .select(
            F.least(earlier_oid, later_oid).alias("oid_a"),
            F.greatest(earlier_oid, later_oid).alias("oid_b"),
            second,
            distance(point("earlier_"), point()).alias("distance"),
            (F.col("earlier_weight") * F.col("weight")).alias("weight"),
        )
    )


MEETINGS_SQL = f"""
SELECT a.oid AS oid_a, b.oid AS oid_b, greatest(a.ts, b.ts) AS ts,
       (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS squared
FROM ({TRACK_POINTS_SQL}) a JOIN ({TRACK_POINTS_SQL}) b
  ON b.ts BETWEEN a.ts - INTERVAL 60 SECOND AND a.ts + INTERVAL 60 SECOND
WHERE a.oid < b.oid AND squared <= 100 * 100
"""
