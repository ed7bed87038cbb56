"""Predict trip durations and destinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.functions.clock import is_workday, seconds_between
from trailgrid.functions.geometry import (
    cell,
    cell_id,
    distance,
    point,
    squared_distance,
)
from trailgrid.learning.holdout import is_held_out
from trailgrid.model import TRAJECTORY_KEYS
from trailgrid.operators.cleaning import filter_timestamped_fixes
from trailgrid.operators.grid import join_within_radius, explode_adjacent_cells
from trailgrid.operators.ranking import top_k_per_group
from trailgrid.operators.sequence import ends, fixes_in_sequence
from trailgrid.operators.skew import join_summary
from trailgrid.sources.scratch import IterationCheckpoint, materialize
from trailgrid.sources.tables import read_table

# Trips between the same two cells of this size share an origin-destination pair (``errand``).
PLACE_CELL_SIZE = 250.0

# Grouping keys of the duration effects, from coarse to fine, each with its shrinkage constant: the
# number of trips at which half of the effect is applied.
_DURATION_EFFECTS = (
    (("workday", "hour"), 20.0),
    (("oid",), 3.0),
    (("errand",), 1.0),
)


def predict_durations(fixes: DataFrame) -> DataFrame:
    """Return the actual and predicted seconds of each held-out trajectory with a positive duration.

    The model is additive in log seconds: a power law in the distance, plus the median effects of
    the time of day, the traveller and the origin-destination pair. Medians make it robust to
    outliers such as GPS loggers left running.
    """
    origin = _place_cell_id("first.")
    destination = _place_cell_id("last.")
    undirected_pair_key = F.xxhash64(
        F.least(origin, destination), F.greatest(origin, destination)
    )
    trips = IterationCheckpoint(
        ends(filter_timestamped_fixes(fixes))
        .select(
            *TRAJECTORY_KEYS,
            seconds_between("first.ts", "last.ts").alias("actual_seconds"),
            F.log(distance(point("first."), point("last.")) + PLACE_CELL_SIZE).alias(
                "log_metres"
            ),
            is_workday("first.ts").alias("workday"),
            F.hour("first.ts").alias("hour"),
            undirected_pair_key.alias("errand"),
        )
        .filter(F.col("actual_seconds") > 0)
    )
    target = F.when(~is_held_out(F.col("id")), F.log("actual_seconds"))
    slope = trips.rows.agg(F.regr_slope(target, "log_metres")).first()[0]
    trend = F.col("log_metres") * min(max(slope or 0.0, 0.0), 1.0)
    intercept = trips.rows.agg(_approx_median(target - trend)).first()[0]

    fitted = trips.rows.withColumn("estimate", trend + F.lit(intercept))
    for keys, shrinkage in _DURATION_EFFECTS:
        weight = F.count(target) / (F.count(target) + shrinkage)
        effects = fitted.groupBy(*keys).agg(
            (_approx_median(target - F.col("estimate")) * weight).alias("effect")
        )
        adjusted_estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
        trips.replace(
            join_summary(fitted, effects, keys)
            .withColumn("estimate", adjusted_estimate)
            .drop("effect")
        )
        fitted = trips.rows
    return fitted.filter(is_held_out(F.col("id"))).select(
        *TRAJECTORY_KEYS, "actual_seconds", F.exp("estimate").alias("predicted_seconds")
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip's duration from its origin, destination, start time and traveller."""
    return predict_durations(read_table(spark, data_dir, "fixes"))


def predict_destinations(
    fixes: DataFrame, min_fixes: int = 10, match_radius: float = 1000.0
) -> DataFrame:
    """Predict the destination of each held-out trajectory from the first half of its fixes.

    People tend to repeat trips. If the object has a training trip with a similar origin and a
    midpoint within ``match_radius``, that trip's destination is used. Otherwise the displacement so
    far is extrapolated by the median factor across all training trips.
    """

    def get_position_at(prefix: str, seq: Column) -> list[Column]:
        return [
            F.max(F.when(F.col("seq") == seq, F.col(axis))).alias(f"{prefix}_{axis}")
            for axis in "xy"
        ]

    n_fixes = F.col("seq_length")
    trips = materialize(
        fixes_in_sequence(fixes)
        .filter(n_fixes >= min_fixes)
        .groupBy(*TRAJECTORY_KEYS)
        .agg(
            *get_position_at("start", F.lit(1)),
            *get_position_at("known", F.floor(n_fixes / 2)),
            *get_position_at("end", n_fixes),
        )
    )
    test_trips = trips.filter(is_held_out(F.col("id")))
    train_trips = trips.filter(~is_held_out(F.col("id")))

    start = point("start_")
    midpoint = point("known_")
    end = point("end_")
    dot_product = (end.x - midpoint.x) * (midpoint.x - start.x) + (
        end.y - midpoint.y
    ) * (midpoint.y - start.y)
    extrapolation_factor = train_trips.agg(
        _approx_median(F.try_divide(dot_product, squared_distance(midpoint, start)))
    ).first()[0]

    def predict_coordinate(axis: str) -> Column:
        displacement = F.col(f"known_{axis}") - F.col(f"start_{axis}")
        extrapolated = F.col(f"known_{axis}") + displacement * (
            extrapolation_factor or 0.0
        )
        return F.coalesce(f"habit.goal_{axis}", extrapolated).alias(f"predicted_{axis}")

    matches = _predict_from_similar_trips(test_trips, train_trips, match_radius)
    return test_trips.join(matches, list(TRAJECTORY_KEYS), "left").select(
        *TRAJECTORY_KEYS,
        *midpoint,
        *end,
        predict_coordinate("x"),
        predict_coordinate("y"),
    )


def _predict_from_similar_trips(
    trips: DataFrame, train_trips: DataFrame, match_radius: float
) -> DataFrame:
    """For each trip, return the destination of its object's most similar training trips, if any.

    Training trips are aggregated by cell, which bounds the number of candidates per location even
    if an object represents a whole fleet.
    """
    trip_patterns = train_trips.groupBy(
        "oid",
        *cell(PLACE_CELL_SIZE, point("start_")),
        _place_cell_id("known_").alias("via"),
        _place_cell_id("end_").alias("to"),
    ).agg(
        F.count("*").alias("n"),
        *(F.avg(f"known_{axis}").alias(axis) for axis in "xy"),
        *(F.avg(f"start_{axis}").alias(f"home_{axis}") for axis in "xy"),
        *(F.avg(f"end_{axis}").alias(f"goal_{axis}") for axis in "xy"),
    )
    top_patterns = top_k_per_group(
        trip_patterns, ["oid", "cell_x", "cell_y", "via"], [F.desc("n"), "to"], 1
    )
    midpoints = trips.select(
        "*", *cell(PLACE_CELL_SIZE, point("start_"), "adjacent_")
    ).withColumns({"x": F.col("known_x"), "y": F.col("known_y")})
    match_distance = F.col("distance") + distance(point("start_"), point("home_"))
    return (
        join_within_radius(
            midpoints,
            explode_adjacent_cells(materialize(top_patterns)),
            match_radius,
            on=["oid", "adjacent_x", "adjacent_y"],
        )
        .filter(
            match_distance
            <= distance(point("known_"), point("start_")) + PLACE_CELL_SIZE
        )
        .groupBy(*TRAJECTORY_KEYS)
        .agg(F.min(F.struct(match_distance, "goal_x", "goal_y")).alias("habit"))
    )


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trajectory's destination from its first half."""
    return predict_destinations(read_table(spark, data_dir, "fixes"))


def _place_cell_id(prefix: str) -> Column:
    return cell_id(PLACE_CELL_SIZE, point(prefix))


def _approx_median(value: Column) -> Column:
    """Return an aggregate for the approximate median, averaging the two middle values."""
    return (
        F.percentile_approx(value, 0.5, 1000) - F.percentile_approx(-value, 0.5, 1000)
    ) / 2
