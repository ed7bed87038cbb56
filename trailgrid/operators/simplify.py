"""Douglas-Peucker simplification of trajectories.

A trajectory that is too long for one task is first split with DataFrame operations until every
chunk is small enough. The Spark and NumPy code paths use the same arithmetic, so the retained fixes
do not depend on which path handles a split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.functions.clock import epoch_seconds, from_epoch_seconds, seconds_between
from trailgrid.functions.geometry import Point, distance, point, squared_distance
from trailgrid.model import FIX_COLUMNS, TRAJECTORY_KEYS, require_positive
from trailgrid.operators import sequence
from trailgrid.operators.cleaning import filter_timestamped_fixes
from trailgrid.operators.groups import Columns
from trailgrid.operators.sequence import (
    CHUNK_KEYS,
    fixes_in_sequence,
    is_gap,
    map_chunks,
)
from trailgrid.sources.scratch import IterationCheckpoint, materialize

# On a regular zigzag, each farthest-point split removes only a few fixes from a chunk. After this
# many iterations, long chunks are split at their midpoint instead.
MAX_FARTHEST_SPLITS = 40

_POINT_COLUMNS = (*CHUNK_KEYS, "second", "x", "y", "own")
_LONG_POINT_COLUMNS = (*_POINT_COLUMNS, "seq", "n_steps", "gap_m")


def simplify(fixes: DataFrame, tolerance: float) -> DataFrame:
    """Simplify timestamped fixes so that each dropped fix is within ``tolerance`` of the result."""
    return _find_vertices(fixes, tolerance).filter("own").select(*FIX_COLUMNS)


def get_simplified_segments(fixes: DataFrame, tolerance: float) -> DataFrame:
    """Return the segments of the simplified trajectories.

    Each row holds the segment's starting fix, its end point (``end_x``, ``end_y``), its length
    (``metres``) and duration (``seconds``), the number of original steps it replaces
    (``n_steps``), and the length of the longest gap among those steps (``gap_m``).
    """
    segments = _find_vertices(fixes, tolerance).filter(F.col("n_steps") > 0).drop("own")
    return segments.withColumn("metres", distance(point("end_"), point()))


def _find_vertices(fixes: DataFrame, tolerance: float) -> DataFrame:
    require_positive("tolerance", tolerance)
    schema = (
        "id bigint, oid bigint, x double, y double, second bigint, own boolean, "
        "end_x double, end_y double, seconds bigint, n_steps bigint, gap_m double"
    )
    chunks = _split_long_chunks(filter_timestamped_fixes(fixes), tolerance)
    vertices = map_chunks(
        chunks, partial(_run_douglas_peucker, tolerance=tolerance), schema
    )
    return vertices.withColumn("ts", from_epoch_seconds(F.col("second"))).drop("second")


def _split_long_chunks(fixes: DataFrame, tolerance: float) -> DataFrame:
    """Split the fixes into chunks that start and end at vertices of the simplified path.

    A split point appears in both adjacent chunks, with ``own`` true in only one of them. For long
    trajectories, ``n_steps`` and ``gap_m`` describe the path to the next remaining fix.
    """
    single_chunk_cols = {
        "chunk": F.lit(0).cast("long"),
        "second": epoch_seconds(),
        "own": F.lit(True),
    }
    long_keys = (
        fixes.groupBy(*TRAJECTORY_KEYS)
        .count()
        .filter(F.col("count") > sequence.MAX_TASK_ROWS)
    )
    if not long_keys.count():
        return fixes.withColumns(single_chunk_cols).select(*_POINT_COLUMNS)

    long_keys = materialize(long_keys)
    short_trajectories = fixes.join(
        long_keys, list(TRAJECTORY_KEYS), "anti"
    ).withColumns(single_chunk_cols)
    squared_step = squared_distance(point("following."), point())
    gap_m = F.when(
        is_gap(squared_step, seconds_between("ts", "following.ts")),
        F.sqrt(squared_step),
    )
    pending = IterationCheckpoint(
        fixes_in_sequence(fixes.join(long_keys, list(TRAJECTORY_KEYS), "semi"))
        .withColumns(single_chunk_cols)
        .withColumns({"n_steps": F.lit(1), "gap_m": gap_m.otherwise(0.0)})
        .select(*_LONG_POINT_COLUMNS)
    )
    finished = [short_trajectories.select(*_POINT_COLUMNS)]
    while not (
        splits := _find_split_points(pending.rows, len(finished) > MAX_FARTHEST_SPLITS)
    ).isEmpty():
        finished.append(
            materialize(pending.rows.join(splits, list(CHUNK_KEYS), "anti"))
        )
        pending.replace(
            _split_chunks(pending.rows.join(splits, list(CHUNK_KEYS)), tolerance)
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), finished, pending.rows
    )


def _fix_struct() -> Column:
    return F.struct("second", "x", "y")


def _find_split_points(points: DataFrame, use_midpoint: bool) -> DataFrame:
    """Return each long chunk's endpoints, maximum squared ``error`` and split point ``corner``."""
    endpoints = points.groupBy(*CHUNK_KEYS).agg(
        F.min(_fix_struct()).alias("first"),
        F.max(_fix_struct()).alias("last"),
        F.count("*").alias("size"),
        F.avg("seq").alias("middle"),
    )
    endpoints = materialize(endpoints.filter(F.col("size") > sequence.MAX_TASK_ROWS))

    def clamped_ratio(numerator: Column, denominator: Column) -> Column:
        return F.least(
            F.greatest(F.try_divide(numerator, denominator), F.lit(0.0)), F.lit(1.0)
        )

    error = _squared_segment_distance(
        point(), point("first."), point("last."), clamped_ratio
    )
    sort_key = F.abs(F.col("seq") - F.col("middle")) if use_midpoint else -error
    return materialize(
        points.join(endpoints, list(CHUNK_KEYS))
        .filter(_fix_struct() < F.col("last"))
        .groupBy(*endpoints.columns)
        .agg(
            F.min_by(_fix_struct(), F.struct(sort_key, "seq")).alias("corner"),
            F.max(error).alias("error"),
            F.max("gap_m").alias("longest_gap"),
        )
    )


def _split_chunks(points: DataFrame, tolerance: float) -> DataFrame:
    """Split each chunk at its split point, or keep only its endpoints if it is within tolerance."""
    fix = _fix_struct()
    split_point = F.col("corner")
    needs_split = F.col("error") > tolerance * tolerance
    both_halves = F.when(needs_split & (fix == split_point), F.lit([False, True]))
    is_later = F.col("is_later")
    return (
        points.filter(needs_split | (fix == F.col("first")) | (fix == F.col("last")))
        .withColumn(
            "is_later",
            F.explode(
                both_halves.otherwise(F.array(needs_split & (fix > split_point)))
            ),
        )
        .withColumns(
            {
                "chunk": F.when(is_later, F.xxhash64(split_point)).otherwise(
                    F.col("chunk")
                ),
                "own": F.col("own") & (is_later | ~needs_split | (fix != split_point)),
                "n_steps": F.when(needs_split, 1).otherwise(F.col("size") - 1),
                "gap_m": F.when(needs_split, F.col("gap_m")).otherwise(
                    F.col("longest_gap")
                ),
            }
        )
        .select(*_LONG_POINT_COLUMNS)
    )


def _run_douglas_peucker(
    points: pa.Table, starts: np.ndarray, tolerance: float
) -> Iterator[Columns]:
    """Run vectorized Douglas-Peucker on all chunks, one recursion level per iteration."""
    x, y, second = (points[name].to_numpy() for name in ("x", "y", "second"))
    is_vertex = np.zeros(len(points), dtype=bool)
    is_vertex[starts] = is_vertex[starts - 1] = True

    def points_at(indices: np.ndarray | slice) -> Point:
        return Point(x[indices], y[indices])

    def clamped_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
        ).clip(0, 1)

    pending = np.flatnonzero(~is_vertex)
    while pending.size:
        vertices = np.flatnonzero(is_vertex)
        end_idx = np.searchsorted(vertices, pending)
        error = _squared_segment_distance(
            points_at(pending),
            points_at(vertices[end_idx - 1]),
            points_at(vertices[end_idx]),
            clamped_ratio,
        )

        is_first = np.r_[True, end_idx[1:] != end_idx[:-1]]
        segment_id = np.cumsum(is_first) - 1
        max_error = np.maximum.reduceat(error, np.flatnonzero(is_first))[segment_id]
        needs_split = max_error > tolerance * tolerance
        farthest = np.flatnonzero(needs_split & (error == max_error))
        _, first_per_segment = np.unique(segment_id[farthest], return_index=True)
        is_vertex[pending[farthest[first_per_segment]]] = True
        pending = pending[needs_split & ~is_vertex[pending]]

    squared_step = squared_distance(points_at(np.s_[1:]), points_at(np.s_[:-1]))
    gap_m = np.append(
        np.sqrt(squared_step) * is_gap(squared_step, np.diff(second)), 0.0
    )
    n_steps = np.ones(len(points), dtype=np.int64)
    if "gap_m" in points.column_names:
        gap_m = points["gap_m"].fill_null(pa.array(gap_m)).to_numpy()
        n_steps = points["n_steps"].fill_null(1).to_numpy()

    vertices = np.flatnonzero(is_vertex)
    is_chunk_end = np.isin(np.roll(vertices, -1), starts)
    next_vertices = np.where(is_chunk_end, vertices, np.roll(vertices, -1))
    yield {
        **{
            name: points[name].take(vertices)
            for name in ("id", "oid", "x", "y", "second", "own")
        },
        "end_x": x[next_vertices],
        "end_y": y[next_vertices],
        "seconds": second[next_vertices] - second[vertices],
        "n_steps": np.add.reduceat(n_steps, vertices) * ~is_chunk_end,
        "gap_m": np.maximum.reduceat(gap_m, vertices) * ~is_chunk_end,
    }


def _squared_segment_distance(p: Point, start: Point, end: Point, share: Callable):
    """Return the squared point-to-segment distance, for Spark columns or NumPy arrays.

    ``share`` must divide its first argument by its second and clamp the result to [0, 1].
    """
    dx = p.x - start.x
    dy = p.y - start.y
    segment_dx = end.x - start.x
    segment_dy = end.y - start.y
    fraction = share(
        dx * segment_dx + dy * segment_dy,
        segment_dx * segment_dx + segment_dy * segment_dy,
    )
    return squared_distance(
        Point(dx, dy), Point(fraction * segment_dx, fraction * segment_dy)
    )
