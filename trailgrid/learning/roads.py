"""Junction-first road network inference from trajectories (after Karagiorgou and Pfoser, 2012).

Junctions are locations where trajectories frequently turn. Links connect junctions that
trajectories pass consecutively, with no recording gap in between.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.functions.clock import epoch_seconds, from_epoch_seconds
from trailgrid.functions.geometry import (
    Point,
    cell_id,
    distance,
    point,
    side_of_line,
    within_distance,
)
from trailgrid.learning.pieces import NOISE_METRES, extract_travel_runs
from trailgrid.model import TRAJECTORY_KEYS
from trailgrid.operators.cleaning import aggregate_by_position
from trailgrid.operators.grid import join_segments_to_points, join_within_radius
from trailgrid.operators.neighbourhood import sum_weights_within_radius
from trailgrid.operators.peaks import find_local_maxima
from trailgrid.operators.sequence import in_sequence
from trailgrid.operators.skew import join_summary
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

MIN_TURN = math.radians(45)
# Shorter segments have no reliable heading.
MIN_SEGMENT_METRES = 100.0
# Maximum distance from a corner to the last fix before it and to the first fix after it.
MAX_CORNER_METRES = 500.0
JUNCTION_RADIUS = 1.5 * NOISE_METRES
JUNCTION_SPACING = 120.0
# Noise grows with traffic, so the threshold is relative: this share of the passing trajectories
# must turn at a junction, and a link must carry this share of the traffic at its less busy end.
MIN_TRAFFIC_SHARE = 0.02
# Slower link traversals are assumed to include a stop and are excluded from the travel time.
MAX_LINK_SECONDS = 1200


def find_turning_points(segments: DataFrame) -> DataFrame:
    """Return ``id, oid, run, x, y, second`` for each sharp turn.

    Fixes rarely fall on a corner, so it is estimated by intersecting the lines through the segments
    before and after it.
    """
    reliable_segments = segments.filter(
        (F.col("n_steps") > 1) & (F.col("metres") >= MIN_SEGMENT_METRES)
    )
    start, end = point(), point("end_")
    next_start = point("following.")
    next_end = point("following.end_")
    start_side = side_of_line(start, next_start, next_end)
    cross_product = start_side - side_of_line(end, next_start, next_end)
    fraction = F.try_divide(start_side, cross_product)
    corner = Point(
        start.x + fraction * (end.x - start.x), start.y + fraction * (end.y - start.y)
    )
    min_cross_product = F.col("metres") * F.col("following.metres") * math.sin(MIN_TURN)
    turn_time = (epoch_seconds() + F.col("seconds") + epoch_seconds("following.ts")) / 2
    return (
        in_sequence(
            reliable_segments,
            segments,
            ["run"],
            ["ts", "x", "y", "end_x", "end_y", "metres"],
        )
        .filter(F.abs(cross_product) >= min_cross_product)
        .filter(
            within_distance(corner, end, MAX_CORNER_METRES)
            & within_distance(corner, next_start, MAX_CORNER_METRES)
        )
        .select(*TRAJECTORY_KEYS, "run", *corner, turn_time)
        .toDF(*TRAJECTORY_KEYS, "run", "x", "y", "second")
    )


def find_junctions(turns: DataFrame, min_turns: int) -> DataFrame:
    """Return ``junction, x, y, n_turns`` for the centroid of each dense cluster of turning points."""
    positions = aggregate_by_position(turns)
    density = sum_weights_within_radius(
        positions.drop("weight"), positions, NOISE_METRES
    )
    peaks = find_local_maxima(
        density.filter(F.col("nearby") >= min_turns), "nearby", JUNCTION_SPACING
    )
    return (
        join_within_radius(materialize(peaks), turns, JUNCTION_RADIUS)
        .groupBy(cell_id(1.0, point("left_")).alias("junction"))
        .agg(
            F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n_turns")
        )
    )


def find_links(
    segments: DataFrame, turns: DataFrame, junctions: DataFrame, min_trajectories: int
) -> DataFrame:
    """Return the junction pairs ``a < b`` that are passed consecutively, with traffic statistics."""
    segments_and_turns = (
        segments.withColumn("second", epoch_seconds().cast("double"))
        .select(*turns.columns, "end_x", "end_y", "seconds", "metres")
        .union(turns.select("*", "x", "y", F.lit(0), F.lit(1.0)))
    )
    fraction = F.least(
        distance(point("junction_"), point()) / F.col("metres"), F.lit(1.0)
    )
    junction_points = junctions.select(
        "junction", F.col("x").alias("junction_x"), F.col("y").alias("junction_y")
    )
    pass_time = (F.col("second") + fraction * F.col("seconds")).alias("moment")
    passes = materialize(
        join_segments_to_points(
            segments_and_turns, junction_points, JUNCTION_RADIUS, "junction_"
        )
        .select(*TRAJECTORY_KEYS, "run", "junction", pass_time)
        .distinct()
        .withColumn("ts", from_epoch_seconds(F.floor("moment")))
    )
    valid_junctions = (
        passes.groupBy("junction")
        .agg(F.count_distinct(*TRAJECTORY_KEYS).alias("n_passers"))
        .join(junctions, "junction")
        .filter(F.col("n_turns") >= F.col("n_passers") * MIN_TRAFFIC_SHARE)
    )
    passes = join_summary(passes, valid_junctions.select("junction"), ["junction"])

    junction = F.col("junction")
    next_junction = F.col("following.junction")
    seconds = F.col("following.moment") - F.col("moment")
    travel_seconds = F.when(seconds <= MAX_LINK_SECONDS, seconds)
    return (
        in_sequence(passes, segments, ["run"], ["ts", "moment", "junction"])
        .filter(junction != next_junction)
        .groupBy(
            F.least(junction, next_junction).alias("a"),
            F.greatest(junction, next_junction).alias("b"),
        )
        .agg(
            F.count_distinct(*TRAJECTORY_KEYS).alias("n_trajectories"),
            F.avg((junction < next_junction).cast("int")).alias("forward_share"),
            F.percentile_approx(travel_seconds, 0.5, 1000).alias("median_seconds"),
        )
        .filter(F.col("n_trajectories") >= min_trajectories)
    )


def drop_low_traffic_links(links: DataFrame) -> DataFrame:
    """Drop links that carry a negligible share of the traffic at both endpoints."""
    endpoints = links.select(
        F.explode(F.array("a", "b")).alias("end"), "n_trajectories"
    )
    junction_traffic = endpoints.groupBy("end").agg(F.sum("n_trajectories"))
    return (
        links.join(junction_traffic.toDF("a", "at_a"), "a")
        .join(junction_traffic.toDF("b", "at_b"), "b")
        .filter(F.col("n_trajectories") >= F.least("at_a", "at_b") * MIN_TRAFFIC_SHARE)
        .select(*links.columns)
    )


def drop_shortcut_links(links: DataFrame) -> DataFrame:
    """Drop links that duplicate a path of two busier links, as these only reflect a missed junction."""
    bidirectional_links = links.select("a", "b", "n_trajectories").union(
        links.select("b", "a", "n_trajectories")
    )
    shortcuts = (
        links.join(bidirectional_links.toDF("a", "via", "n_first"), "a")
        .join(bidirectional_links.toDF("via", "b", "n_second"), ["via", "b"])
        .filter(F.least("n_first", "n_second") > F.col("n_trajectories"))
    )
    return links.join(shortcuts, ["a", "b"], "anti")


def build_road_network(
    fixes: DataFrame, min_turns: int = 2, min_trajectories: int = 2
) -> DataFrame:
    """Return one row per link, with its junction ids and positions, length and traffic statistics.

    ``forward_share`` is the fraction of the traffic that runs from the first junction to the second.
    """
    segments = materialize(extract_travel_runs(fixes))
    turns = materialize(find_turning_points(segments))
    junctions = materialize(find_junctions(turns, min_turns))
    links = materialize(find_links(segments, turns, junctions, min_trajectories))
    links = drop_shortcut_links(materialize(drop_low_traffic_links(links)))

    def prefix_junctions(prefix: str) -> DataFrame:
        return junctions.drop("n_turns").toDF(
            f"{prefix}_junction", f"{prefix}_x", f"{prefix}_y"
        )

    def get_endpoint_columns(prefix: str) -> list[Column]:
        return [F.col(f"{prefix}_junction"), *point(f"{prefix}_")]

    return (
        links.withColumnsRenamed({"a": "from_junction", "b": "to_junction"})
        .join(prefix_junctions("from"), "from_junction")
        .join(prefix_junctions("to"), "to_junction")
        .select(
            *get_endpoint_columns("from"),
            *get_endpoint_columns("to"),
            distance(point("from_"), point("to_")).alias("length_m"),
            "n_trajectories",
            "forward_share",
            "median_seconds",
        )
    )


def infer_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a road network of junctions and links from the stored trajectories."""
    return build_road_network(read_table(spark, data_dir, "fixes"))
