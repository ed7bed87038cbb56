"""Segmentation of trajectories into straight travel segments, the input to route mining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.operators.sequence import in_sequence
from trailgrid.operators.simplify import get_simplified_segments
from trailgrid.plans.traffic import MAX_TRAVEL_SPEED
from trailgrid.sources.scratch import materialize

# This simplification tolerance removes GPS noise but preserves street corners.
NOISE_METRES = 25.0
# Segments with a longer recording gap, or an impossible speed, do not count as observed travel.
MAX_GAP_METRES = 200.0


def extract_travel_segments(fixes: DataFrame) -> DataFrame:
    """Return the straight segments of all trajectories, excluding GPS jumps and recording gaps."""
    return get_simplified_segments(fixes, NOISE_METRES).filter(_is_travel_segment())


def extract_travel_runs(fixes: DataFrame) -> DataFrame:
    """Like :func:`extract_travel_segments`, with a ``run`` ID that changes at each jump or gap."""
    is_run_boundary = (F.col("metres") > NOISE_METRES) & ~_is_travel_segment()
    segments = get_simplified_segments(fixes, NOISE_METRES).withColumn(
        "run", is_run_boundary.cast("long")
    )
    segments = materialize(segments)
    return (
        in_sequence(segments, segments, running=["run"])
        .filter(_is_travel_segment())
        .select(*segments.columns)
    )


def _is_travel_segment() -> Column:
    metres = F.col("metres")
    return (
        (metres > NOISE_METRES)
        & (metres <= F.col("seconds") * MAX_TRAVEL_SPEED)
        & (F.col("gap_m") <= MAX_GAP_METRES)
    )


def subdivide_segments(segments: DataFrame, max_length: Column | float) -> DataFrame:
    """Split segments into equal parts of at most ``max_length`` metres.

    Endpoints and length are recomputed for each part.
    """
    n_parts = F.ceil(F.col("metres") / max_length)

    def interpolate(offset: int, axis: str) -> Column:
        start, end = F.col(axis), F.col(f"end_{axis}")
        return start + (end - start) * (F.col("part") + offset) / n_parts

    endpoints = {
        "x": interpolate(0, "x"),
        "y": interpolate(0, "y"),
        "end_x": interpolate(1, "x"),
        "end_y": interpolate(1, "y"),
    }
    return (
        segments.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .withColumns({**endpoints, "metres": F.col("metres") / n_parts})
        .drop("part")
    )
