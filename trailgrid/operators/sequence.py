"""Time order within trajectories, without ever holding a long trajectory in one task.

A window over a trajectory sends all its fixes to one task, so it is used only after a check that
all are short. Otherwise fixes are ordered within slices of time, an hour or as much less as the
densest trajectory needs, and just one summary row per slice is ordered across the trajectory.
Either way, the number of tasks follows the number of fixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgrid.functions.clock import epoch_seconds, period_index, seconds_between
from trailgrid.functions.geometry import distance, point
from trailgrid.model import FIX_COLUMNS, FIX_ORDER, TRAJECTORY_KEYS
from trailgrid.operators.cleaning import TRACK_POINTS_SQL, filter_timestamped_fixes
from trailgrid.operators.groups import Columns, GroupScan, map_groups, flag_group_starts
from trailgrid.session import repartition_by_row_count

# The most rows of one trajectory that a task is asked to order on its own.
MAX_TASK_ROWS = 250_000
CHUNK_KEYS = (*TRAJECTORY_KEYS, "chunk")

# Between two fixes that are farther apart than this, the way taken is unknown.
MAX_STEP_METRES, MAX_STEP_SECONDS = 2000.0, 300

_MAX_SLICE_SECONDS = 3600
# Slices are sized for bursts of this many times a trajectory's mean rate of fixes.
_BURST_FACTOR = 10


class _SizeEstimate(NamedTuple):
    n_fixes: int
    # How long a slice may be if any trajectory has too many fixes; otherwise None.
    slice_seconds: int | None


def fixes_in_sequence(fixes: DataFrame) -> DataFrame:
    """Give each distinct fix with a position and a time its place in its trajectory.

    The added columns are ``previous`` and ``following`` (``ts, x, y`` of the adjacent fixes as
    structs, null at the ends), ``seq`` (from 1) and ``seq_length``. Unused ones are not computed.
    """
    points = filter_timestamped_fixes(fixes).select(*FIX_COLUMNS)
    return _add_sequence_columns(
        points, TRAJECTORY_KEYS, FIX_ORDER, _estimate_sizes(fixes), distinct=True
    )


def in_sequence(
    rows: DataFrame,
    fixes: DataFrame,
    per: Sequence[str] = (),
    order: Sequence[str] = FIX_ORDER,
    running: Sequence[str] = (),
) -> DataFrame:
    """As :func:`fixes_in_sequence`, for rows derived from ``fixes``, which give the size check.

    There is one sequence for each trajectory and value of ``per``. ``order`` must start with a
    non-null time and be unique in a sequence; ``previous`` and ``following`` hold its columns. The
    non-null ``running`` columns are replaced with their sums up to and including each row.
    """
    return _add_sequence_columns(
        rows, [*per, *TRAJECTORY_KEYS], order, _estimate_sizes(fixes), running
    )


def is_gap(squared_metres, seconds):
    """Whether a step, given by columns or by arrays, is a gap in the recording."""
    return (squared_metres > MAX_STEP_METRES**2) | (seconds > MAX_STEP_SECONDS)


def compute_steps(fixes: DataFrame) -> DataFrame:
    """Each fix in sequence that has a successor, with the ``metres`` and ``seconds`` to it."""
    return (
        fixes_in_sequence(fixes)
        .filter(F.col("following").isNotNull())
        .withColumn("metres", distance(point("following."), point()))
        .withColumn("seconds", seconds_between("ts", "following.ts"))
    )


def ends(fixes: DataFrame, keys: Sequence[str] = TRAJECTORY_KEYS) -> DataFrame:
    """The ``first`` and ``last`` fix of each trajectory, as structs of ``ts, x, y``."""
    entry = F.struct(*FIX_ORDER)
    return fixes.groupBy(*keys).agg(
        F.min(entry).alias("first"), F.max(entry).alias("last")
    )


def get_last_positions(fixes: DataFrame) -> DataFrame:
    """``id, oid, x, y`` of the place where each trajectory ends."""
    return ends(fixes).select(*TRAJECTORY_KEYS, "last.x", "last.y")


def split_into_chunks(fixes: DataFrame, look_ahead: int = 0) -> DataFrame:
    """Cut long trajectories between slices into numbered chunks of about ``MAX_TASK_ROWS`` fixes.

    The result is ``id, oid, chunk, second, x, y, own``. With ``look_ahead``, a chunk also gets the
    fixes after it, at least up to the first that is so many seconds later; they are not ``own``.
    """
    points = filter_timestamped_fixes(fixes).select(*FIX_COLUMNS)
    columns = [*CHUNK_KEYS, epoch_seconds().alias("second"), "x", "y", "own"]
    slice_seconds = _estimate_sizes(fixes).slice_seconds
    if slice_seconds is None:
        return points.withColumns({"chunk": F.lit(1), "own": F.lit(True)}).select(
            *columns
        )

    slice_keys = [*TRAJECTORY_KEYS, "slice"]
    sliced = points.distinct().withColumn("slice", period_index(slice_seconds))
    whole = Window.partitionBy(*TRAJECTORY_KEYS)
    across = whole.orderBy("slice")
    slices_back = math.ceil(look_ahead / slice_seconds) + 1 if look_ahead else 0
    routes = (
        sliced.groupBy(*slice_keys)
        .count()
        .withColumn(
            "filled",
            F.floor((F.sum("count").over(across) - F.col("count")) / MAX_TASK_ROWS),
        )
        .withColumn("home", F.dense_rank().over(whole.orderBy("filled")))
        .withColumn(
            "readers", F.collect_set("home").over(across.rowsBetween(-slices_back, 0))
        )
        .select(*slice_keys, "home", F.explode("readers").alias("chunk"))
        .withColumn("own", F.col("chunk") == F.col("home"))
    )
    return sliced.join(routes, slice_keys).select(*columns)


def map_chunks(chunks: DataFrame, scan: GroupScan, schema: str) -> DataFrame:
    """Run ``scan`` on the distinct rows of whole chunks, in their order in time."""
    order = ["second", "x", "y"]

    def scan_distinct(table: pa.Table, starts: np.ndarray) -> Iterable[Columns]:
        kept = np.flatnonzero(flag_group_starts(table, [*CHUNK_KEYS, *order]))
        return scan(table.take(kept), kept.searchsorted(starts))

    return map_groups(chunks, CHUNK_KEYS, order, scan_distinct, schema)


def _estimate_sizes(fixes: DataFrame) -> _SizeEstimate:
    size = F.count("ts")
    spacing = F.try_divide(seconds_between(F.min("ts"), F.max("ts")), size).alias(
        "spacing"
    )
    trajectories = fixes.groupBy(*TRAJECTORY_KEYS).agg(size.alias("size"), spacing)
    if_long = F.when(F.col("size") > MAX_TASK_ROWS, F.col("spacing"))
    n_fixes, densest = trajectories.agg(F.sum("size"), F.min(if_long)).first()
    if densest is None:
        return _SizeEstimate(n_fixes or 0, None)
    seconds = int(densest * MAX_TASK_ROWS / _BURST_FACTOR)
    return _SizeEstimate(n_fixes, min(max(seconds, 1), _MAX_SLICE_SECONDS))


def _add_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes: _SizeEstimate,
    running: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    def gathered(table: DataFrame, by: Sequence[str]) -> DataFrame:
        # One shuffle serves both the removal of repeats and the window, unless it is by doubles.
        types = dict(table.dtypes)
        table = repartition_by_row_count(
            table, [name for name in by if types[name] != "double"], sizes.n_fixes
        )
        return table.distinct() if distinct else table

    if sizes.slice_seconds is None:
        return gathered(rows, keys).withColumns(
            _build_window_columns(keys, order, running)
        )

    slice_keys = [*keys, "slice"]
    sliced = rows.withColumn("slice", period_index(sizes.slice_seconds, order[0]))
    sliced = gathered(sliced, slice_keys)
    entry = F.struct(*order)
    whole = Window.partitionBy(*keys)
    across = whole.orderBy("slice")
    seams = (
        sliced.groupBy(*slice_keys)
        .agg(
            F.min(entry).alias("first"),
            F.max(entry).alias("last"),
            F.count("*").alias("size"),
            *(F.sum(name).alias(name) for name in running),
        )
        .select(
            *slice_keys,
            *(
                (F.sum(name).over(across) - F.col(name)).alias(f"{name}_before")
                for name in running
            ),
            F.lag("last").over(across).alias("before_slice"),
            F.lead("first").over(across).alias("after_slice"),
            (F.sum("size").over(across) - F.col("size")).alias("rows_before"),
            F.sum("size").over(whole).alias("all_rows"),
        )
    )
    return (
        sliced.withColumns(_build_window_columns(slice_keys, order, running))
        .join(seams, slice_keys)
        .withColumns({name: F.col(name) + F.col(f"{name}_before") for name in running})
        .select(
            *rows.columns,
            F.coalesce("previous", "before_slice").alias("previous"),
            F.coalesce("following", "after_slice").alias("following"),
            (F.col("rows_before") + F.col("seq")).alias("seq"),
            F.col("all_rows").alias("seq_length"),
        )
    )


def _build_window_columns(
    keys: Sequence[str], order: Sequence[str], running: Sequence[str]
) -> dict[str, Column]:
    in_order = Window.partitionBy(*keys).orderBy(*order)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {
        "previous": F.lag(F.struct(*order)).over(in_order),
        "following": F.lead(F.struct(*order)).over(in_order),
        "seq": F.row_number().over(in_order).cast("long"),
        "seq_length": F.count("*").over(whole),
        **{name: F.sum(name).over(in_order) for name in running},
    }


SEQUENCE_SQL = f"""
SELECT *, row_number() OVER w AS seq,
       lag(x) OVER w AS previous_x, lag(y) OVER w AS previous_y, lag(ts) OVER w AS previous_ts,
       lead(x) OVER w AS next_x, lead(y) OVER w AS next_y, lead(ts) OVER w AS next_ts,
       sqrt((next_x - x) * (next_x - x) + (next_y - y) * (next_y - y)) AS metres,
       date_diff('second', ts, next_ts) AS seconds
FROM ({TRACK_POINTS_SQL}) WINDOW w AS (PARTITION BY id, oid ORDER BY ts, x, y)
"""

LAST_FIXES_SQL = f"SELECT id, oid, x, y, ts FROM ({SEQUENCE_SQL}) WHERE next_ts IS NULL"
