"""Detection of corridors: route sections that many trajectories travel in the same direction.

This follows the partition-and-group approach of Lee et al. (2007), but groups segments on a grid
instead of comparing them pairwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.functions.geometry import cell, point
from trailgrid.learning.pieces import subdivide_segments, extract_travel_segments
from trailgrid.model import TRAJECTORY_KEYS
from trailgrid.operators.components import connected_components
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

NUM_HEADINGS = 8
# Link two lanes if at least this share of the busier lane's trajectories moves from one to the
# other. A relative threshold keeps side traffic from merging streets at any data volume.
MIN_THROUGH_SHARE = 0.25


def find_corridors(
    fixes: DataFrame,
    cell_size: float = 100.0,
    min_trajectories: int = 5,
    min_length: float = 300.0,
) -> DataFrame:
    """Return one row per corridor with its representative path, length, heading, speed and traffic.

    A *lane* is a grid cell paired with one of eight headings. Lanes with enough through traffic are
    linked, and each connected component is a corridor. ``heading_deg`` is measured anticlockwise
    from east.
    """
    angle = F.atan2(F.col("end_y") - F.col("y"), F.col("end_x") - F.col("x"))
    segments = extract_travel_segments(fixes).withColumns(
        {
            "heading": F.pmod(
                F.floor(angle / (math.tau / NUM_HEADINGS) + 0.5), NUM_HEADINGS
            ),
            "pace": F.col("seconds") / F.col("metres"),
        }
    )

    def lane_id(prefix: str) -> Column:
        return F.xxhash64("heading", *cell(cell_size, point(prefix)))

    subsegments = materialize(
        subdivide_segments(segments, cell_size).select(
            *TRAJECTORY_KEYS,
            "heading",
            *point(),
            "pace",
            lane_id("").alias("src"),
            lane_id("end_").alias("dst"),
        )
    )
    transitions = subsegments.filter(F.col("src") != F.col("dst"))
    flows = materialize(
        transitions.groupBy("src", "dst").agg(
            F.count_distinct(*TRAJECTORY_KEYS).alias("n")
        )
    )
    edges = (
        flows.filter(F.col("n") >= min_trajectories)
        .join(flows.groupBy("src").agg(F.sum("n").alias("n_leaving")), "src")
        .join(flows.groupBy("dst").agg(F.sum("n").alias("n_entering")), "dst")
        .filter(F.col("n") >= F.greatest("n_leaving", "n_entering") * MIN_THROUGH_SHARE)
    )
    corridor_segments = subsegments.join(
        connected_components(edges).toDF("src", "corridor_id"), "src"
    )

    traffic = (
        corridor_segments.groupBy("corridor_id", "heading", *TRAJECTORY_KEYS)
        .agg((1 / F.avg("pace")).alias("speed"))
        .groupBy(
            "corridor_id",
            (F.col("heading") * (360 / NUM_HEADINGS)).alias("heading_deg"),
        )
        .agg(
            F.count("*").alias("n_trajectories"),
            F.count_distinct("oid").alias("n_objects"),
            F.avg("speed").alias("mean_speed"),
        )
    )
    paths = _compute_representative_paths(corridor_segments, cell_size).filter(
        F.col("length_m") >= min_length
    )
    return traffic.join(paths, "corridor_id")


def _compute_representative_paths(
    corridor_segments: DataFrame, spacing: float
) -> DataFrame:
    """Build each corridor's path by averaging positions in ``spacing``-metre bins along its heading."""
    angle = F.col("heading") * (math.tau / NUM_HEADINGS)
    bin_index = F.floor(
        (F.col("x") * F.cos(angle) + F.col("y") * F.sin(angle)) / spacing
    )
    sorted_positions = F.sort_array(
        F.collect_list(F.struct("station", "position"))
    ).getField("position")
    segment_lengths = F.zip_with(
        "path",
        F.slice("path", 2, F.size("path")),
        lambda a, b: F.hypot(b.x - a.x, b.y - a.y),
    )
    return (
        corridor_segments.groupBy("corridor_id", bin_index.alias("station"))
        .agg(F.struct(F.avg("x").alias("x"), F.avg("y").alias("y")).alias("position"))
        .groupBy("corridor_id")
        .agg(sorted_positions.alias("path"))
        .withColumn(
            "length_m",
            F.aggregate(
                F.array_compact(segment_lengths), F.lit(0.0), lambda acc, x: acc + x
            ),
        )
    )


def common_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the corridors that many trajectories share, each with a typical path and its traffic."""
    return find_corridors(read_table(spark, data_dir, "fixes"))
