"""Classify the travel mode of trajectories from their motion features."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import DEFAULT_SEED
from trailgrid.functions.clock import seconds_between
from trailgrid.functions.geometry import distance, point
from trailgrid.learning.holdout import is_held_out
from trailgrid.model import TRAJECTORY_KEYS
from trailgrid.operators.sequence import fixes_in_sequence
from trailgrid.plans.traffic import MAX_STEP_SECONDS, MAX_TRAVEL_SPEED, MIN_TRAVEL_SPEED
from trailgrid.session import shuffle_partitions
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

MODES = ("walk", "bike", "bus", "car", "train")

_SPEED_PERCENTILES = (25, 50, 75, 90)
# Sentinel below every valid value, so that a tree can split off trajectories with a missing feature.
_MISSING_VALUE = -1.0


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return ``id, oid, known_mode`` for the trajectories whose valid labels all agree."""
    mode = F.lower(F.trim("travel_mode"))
    return (
        labels.filter(mode.isin(*MODES))
        .groupBy(*TRAJECTORY_KEYS)
        .agg(F.when(F.min(mode) == F.max(mode), F.min(mode)).alias("known_mode"))
        .dropna()
    )


def extract_motion_features(fixes: DataFrame) -> DataFrame:
    """Return each trajectory's speed statistics, braking and stop rates, and distance travelled."""

    def compute_speed(neighbour: str) -> Column:
        seconds = F.abs(seconds_between("ts", f"{neighbour}.ts"))
        raw_speed = F.try_divide(distance(point(f"{neighbour}."), point()), seconds)
        return F.when(
            (seconds <= MAX_STEP_SECONDS) & (raw_speed <= MAX_TRAVEL_SPEED), raw_speed
        )

    speed = F.col("speed")
    previous_speed = F.col("speed_before")
    is_moving = speed >= MIN_TRAVEL_SPEED
    was_moving = previous_speed >= MIN_TRAVEL_SPEED
    moving_speed = F.when(is_moving, speed)
    quantiles = F.percentile_approx(
        moving_speed, [percent / 100 for percent in _SPEED_PERCENTILES], 200
    )
    return (
        fixes_in_sequence(fixes)
        .withColumns(
            {
                "speed": compute_speed("following"),
                "speed_before": compute_speed("previous"),
            }
        )
        .groupBy(*TRAJECTORY_KEYS)
        .agg(
            *(
                quantiles[i].alias(f"speed_p{percent}")
                for i, percent in enumerate(_SPEED_PERCENTILES)
            ),
            (F.stddev_pop(moving_speed) / F.avg(moving_speed)).alias("unevenness"),
            F.avg(F.when(was_moving, (speed < previous_speed / 2).cast("int"))).alias(
                "braking_rate"
            ),
            F.avg((~is_moving).cast("int")).alias("halted_share"),
            F.sum(moving_speed * seconds_between("ts", "following.ts")).alias("metres"),
        )
        .fillna(_MISSING_VALUE)
    )


def classify_trajectories(
    fixes: DataFrame, labels: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a random forest on the labels that are not held out, and apply it to all trajectories.

    ``predicted_mode`` is null only if the training set is empty.
    """
    features = extract_motion_features(fixes)
    feature_columns = [name for name in features.columns if name not in TRAJECTORY_KEYS]
    examples = materialize(
        features.join(clean_labels(labels), list(TRAJECTORY_KEYS), "left")
    )
    examples = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(examples)
    examples = examples.withColumn("held_out", is_held_out(F.col("id")))

    modes = F.lit(list(MODES))
    train_examples = examples.filter(
        ~F.col("held_out") & F.col("known_mode").isNotNull()
    )
    if train_examples.isEmpty():
        predictions = examples.withColumn("prediction", F.lit(None))
    else:
        # Sampling depends on row position within a partition, so repartition and sort for reproducibility.
        train_examples = (
            train_examples.withColumn(
                "label", F.array_position(modes, F.col("known_mode")) - 1
            )
            .withMetadata(
                "label", {"ml_attr": {"type": "nominal", "vals": list(MODES)}}
            )
            .repartition(shuffle_partitions(fixes.sparkSession), *TRAJECTORY_KEYS)
            .sortWithinPartitions(*TRAJECTORY_KEYS)
        )
        classifier = RandomForestClassifier(numTrees=40, maxDepth=7, seed=seed)
        predictions = classifier.fit(train_examples).transform(examples)
    predicted_mode = F.get(modes, F.col("prediction").cast("int")).alias(
        "predicted_mode"
    )
    return predictions.select(
        *TRAJECTORY_KEYS, "held_out", "known_mode", predicted_mode
    )


def predict_travel_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on user labels and classify each trajectory as walk, bike, bus, car or train."""
    fixes = read_table(spark, data_dir, "fixes")
    labels = read_table(spark, data_dir, "trip_labels")
    return classify_trajectories(fixes, labels)
