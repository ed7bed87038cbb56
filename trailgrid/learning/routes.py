"""Detect trajectories that deviate from the typical routes between areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.functions.geometry import cell, cell_id, distance, point
from trailgrid.learning.pieces import subdivide_segments, extract_travel_segments
from trailgrid.model import TRAJECTORY_KEYS
from trailgrid.operators.grid import explode_adjacent_cells
from trailgrid.operators.sequence import compute_steps
from trailgrid.operators.skew import join_summary
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

# If a trip has too few peers, its areas and route cells are scaled up by these factors.
AREA_SCALE_FACTORS = (1, 2, 4, 8, 16)
CELLS_PER_AREA = 5
# A cell is off-route if less than this share of a trip's peers pass through it or an adjacent cell.
RARE_CELL_SHARE = 0.1
# A stop is at least this long below this speed in one cell, which excludes waits at red lights.
MIN_STOP_SECONDS, MAX_STOP_SPEED = 300, 0.3


def score_routes(
    fixes: DataFrame,
    area_size: float = 1000.0,
    min_peers: int = 5,
    max_detour: float = 1.5,
    max_off_route: float = 0.5,
) -> DataFrame:
    """Score each trajectory against its peers, the other trips between the same areas.

    Returns one row per trajectory. ``kind`` is ``errand`` if it detours for a stop, otherwise
    ``round_trip`` if it ends within half an area of its start, otherwise ``one_way``. Errands are
    measured via the stop and round trips via the farthest point. ``local`` trajectories stay within
    half an area of their start and ``no_travel`` ones have no usable movement; neither is scored.

    ``area_m`` is the smallest area size that yields ``min_peers``. ``detour_ratio`` is the length
    divided by ``usual_m``, the length the peers would need for the same distance.
    ``off_route_share`` is the fraction of the length in cells that peers rarely use. If no area size
    yields enough peers, the expected length comes from all trips of similar distance and the share
    is null. ``is_unusual`` is true if either metric exceeds its threshold, or if the trip is a round
    trip with no peers.
    """
    segments = materialize(extract_travel_segments(fixes))
    trips = materialize(
        _summarise_trips(
            segments, _find_stops(fixes, area_size / CELLS_PER_AREA), area_size
        )
    )
    non_local_trips = trips.filter(F.col("kind") != "local")
    peer_groups = materialize(_with_peer_groups(non_local_trips, area_size))

    has_enough_peers = F.col("n_peers") >= min_peers
    peer_columns = (
        F.when(has_enough_peers, F.col(name)).alias(name)
        for name in ("areas", "of_peers")
    )
    finest_group = F.min_by(
        F.struct("area_m", "n_peers", *peer_columns),
        F.struct(~has_enough_peers, "area_m"),
    )
    selected_groups = peer_groups.groupBy(*TRAJECTORY_KEYS).agg(
        finest_group.alias("finest")
    )
    selected_groups = materialize(selected_groups.select(*TRAJECTORY_KEYS, "finest.*"))
    trips_without_peers = peer_groups.filter(
        (F.col("area_m") == area_size * AREA_SCALE_FACTORS[1]) & (F.col("n_peers") == 0)
    )
    band_circuity = non_local_trips.groupBy("distance_band").agg(
        _median_circuity().alias("of_band")
    )

    trajectories = fixes.select(*TRAJECTORY_KEYS).distinct()
    for metrics in (
        join_summary(trips, band_circuity, ["distance_band"], "left"),
        selected_groups,
        _compute_off_route_shares(segments, peer_groups, selected_groups),
        trips_without_peers.select(
            *TRAJECTORY_KEYS, (F.col("kind") == "round_trip").alias("is_lone_round")
        ),
    ):
        trajectories = trajectories.join(metrics, list(TRAJECTORY_KEYS), "left")
    expected_length = F.when(
        F.col("kind") != "local", F.col("direct_m") * F.coalesce("of_peers", "of_band")
    )
    detour_ratio = F.col("length_m") / expected_length
    is_off_route = (F.col("off_route_share") > max_off_route) | F.col("is_lone_round")
    return trajectories.select(
        *TRAJECTORY_KEYS,
        F.coalesce("kind", F.lit("no_travel")).alias("kind"),
        *point("from_"),
        *point("to_"),
        "area_m",
        "n_peers",
        "length_m",
        expected_length.alias("usual_m"),
        detour_ratio.alias("detour_ratio"),
        "off_route_share",
        ((detour_ratio > max_detour) | is_off_route)
        .eqNullSafe(True)
        .alias("is_unusual"),
    )


def _find_stops(fixes: DataFrame, cell_size: float) -> DataFrame:
    return (
        compute_steps(fixes)
        .filter(
            F.col("metres")
            <= F.least(F.col("seconds") * MAX_STOP_SPEED, F.lit(cell_size))
        )
        .groupBy(*TRAJECTORY_KEYS, cell_id(cell_size))
        .agg(
            F.min("x").alias("x"),
            F.min("y").alias("y"),
            F.sum("seconds").alias("seconds"),
        )
        .filter(F.col("seconds") >= MIN_STOP_SECONDS)
    )


def _summarise_trips(
    segments: DataFrame, stops: DataFrame, area_size: float
) -> DataFrame:
    """Return each moving trajectory's endpoints, length, ``goal`` and ``direct_m`` via that goal."""
    endpoints = materialize(
        segments.groupBy(*TRAJECTORY_KEYS).agg(
            *(F.min_by(axis, "ts").alias(f"from_{axis}") for axis in "xy"),
            *(F.max_by(f"end_{axis}", "ts").alias(f"to_{axis}") for axis in "xy"),
            F.sum("metres").alias("length_m"),
        )
    )
    start = point("from_")
    end = point("to_")
    goal = point("goal.")
    detour_metres = (
        distance(start, point()) + distance(point(), end) - distance(start, end)
    )
    detour_stops = (
        stops.join(endpoints, list(TRAJECTORY_KEYS))
        .filter(detour_metres >= area_size / 2)
        .groupBy(*TRAJECTORY_KEYS)
        .agg(
            F.max_by(F.struct("x", "y"), F.struct(detour_metres, "x", "y")).alias(
                "stop"
            )
        )
    )
    segment_end = F.struct(F.col("end_x").alias("x"), F.col("end_y").alias("y"))
    displacement = distance(start, point("end_"))
    ends_near_start = distance(start, end) < area_size / 2
    kind = (
        F.when(F.col("reach") < area_size / 2, "local")
        .when(F.col("stop").isNotNull(), "errand")
        .otherwise(F.when(ends_near_start, "round_trip").otherwise("one_way"))
    )
    trip_end = F.struct(end.x.alias("x"), end.y.alias("y"))
    return (
        segments.join(endpoints, list(TRAJECTORY_KEYS))
        .groupBy(*endpoints.columns)
        .agg(
            F.max(displacement).alias("reach"),
            F.max_by(segment_end, F.struct(displacement, segment_end)).alias("far"),
        )
        .join(detour_stops, list(TRAJECTORY_KEYS), "left")
        .withColumn("kind", kind)
        .withColumn(
            "goal", F.coalesce("stop", F.when(ends_near_start, F.col("far")), trip_end)
        )
        .withColumn("direct_m", distance(start, goal) + distance(goal, end))
        .withColumn("distance_band", F.floor(F.log2("direct_m")))
    )


def _median_circuity() -> Column:
    median = F.percentile_approx(F.col("length_m") / F.col("direct_m"), 0.5, 1000)
    return F.greatest(median, F.lit(1.0))


def _with_peer_groups(trips: DataFrame, area_size: float) -> DataFrame:
    """Return one row per trip and area size, with statistics for trips of the same kind and areas."""
    origin, goal = (
        cell_id(F.col("area_m"), point(prefix)) for prefix in ("from_", "goal.")
    )
    keyed_trips = trips.withColumn(
        "area_m", F.explode(F.lit([area_size * scale for scale in AREA_SCALE_FACTORS]))
    )
    keyed_trips = keyed_trips.withColumn(
        "areas",
        F.xxhash64("area_m", "kind", F.least(origin, goal), F.greatest(origin, goal)),
    )
    peer_stats = keyed_trips.groupBy("areas").agg(
        (F.count("*") - 1).alias("n_peers"), _median_circuity().alias("of_peers")
    )
    return join_summary(
        keyed_trips.select(*TRAJECTORY_KEYS, "kind", "area_m", "areas"),
        peer_stats,
        ["areas"],
    )


def _compute_off_route_shares(
    segments: DataFrame, peer_groups: DataFrame, selected_groups: DataFrame
) -> DataFrame:
    """Compute each trip's off-route share from per-cell peer counts, avoiding pairwise comparisons."""
    cell_size = F.col("area_m") / CELLS_PER_AREA
    members = join_summary(
        peer_groups, selected_groups.select("areas").distinct(), ["areas"]
    )
    route_cells = materialize(
        subdivide_segments(segments.join(members, list(TRAJECTORY_KEYS)), cell_size / 2)
        .groupBy(*TRAJECTORY_KEYS, "areas", *cell(cell_size))
        .agg(F.sum("metres").alias("metres"))
    )
    cell_peer_counts = (
        explode_adjacent_cells(route_cells)
        .groupBy(
            "areas",
            F.col("adjacent_x").alias("cell_x"),
            F.col("adjacent_y").alias("cell_y"),
        )
        .agg((F.count_distinct(*TRAJECTORY_KEYS) - 1).alias("n_others"))
    )
    is_rare = F.col("n_others") < F.col("n_peers") * RARE_CELL_SHARE
    off_route_metres = F.when(is_rare, F.col("metres")).otherwise(0.0)
    selected_cells = route_cells.join(selected_groups, [*TRAJECTORY_KEYS, "areas"])
    return (
        join_summary(selected_cells, cell_peer_counts, ["areas", "cell_x", "cell_y"])
        .groupBy(*TRAJECTORY_KEYS)
        .agg((F.sum(off_route_metres) / F.sum("metres")).alias("off_route_share"))
    )


def unusual_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trajectories that take a detour or a route that their peers rarely use."""
    return score_routes(read_table(spark, data_dir, "fixes"))
