"""Stay-point detection (Li et al., 2008).

The algorithm is sequential: the end of one stay determines where the next can start. Long
trajectories are still scanned in parallel. Each chunk is first scanned assuming that no stay is in
progress at its start. Only chunks where that assumption fails are rescanned, using the anchor
propagated from the preceding chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgrid.functions.clock import from_epoch_seconds
from trailgrid.functions.geometry import bounding_rect
from trailgrid.model import TRAJECTORY_KEYS, require_positive
from trailgrid.operators.groups import Columns, GroupScan
from trailgrid.operators.sequence import CHUNK_KEYS, split_into_chunks, map_chunks
from trailgrid.sources.scratch import IterationCheckpoint, materialize

_ANCHOR_SCHEMA = "id bigint, oid bigint, chunk int, second bigint, x double, y double"
# The part of a stay within one chunk. Summing offsets from the anchor preserves precision.
_PARTIAL_STAY_SCHEMA = f"{_ANCHOR_SCHEMA}, last_second bigint, n bigint, sum_dx double, sum_dy double, runs_on boolean"


def find_stays(fixes: DataFrame, radius: float, min_seconds: int) -> DataFrame:
    """Return the stays of each trajectory as ``id, oid, arrive_ts, leave_ts, x, y, n_fixes``.

    A run starts at an anchor point and ends before the first later point more than ``radius`` away
    from it. A run lasting at least ``min_seconds`` is a stay, located at the mean of its positions,
    and the point after the run becomes the next anchor. Otherwise the anchor advances by one point.
    """
    require_positive("radius", radius)
    require_positive("min_seconds", min_seconds)
    scan_fn = partial(_scan, radius=radius, min_seconds=min_seconds)
    chunks = split_into_chunks(fixes, look_ahead=min_seconds)
    partial_stays = IterationCheckpoint(
        map_chunks(chunks, scan_fn, _PARTIAL_STAY_SCHEMA)
    )

    cross_chunk_stays = partial_stays.rows.where("runs_on")
    if not cross_chunk_stays.isEmpty():
        _rescan_until_converged(
            partial_stays,
            materialize(chunks.join(cross_chunk_stays, list(TRAJECTORY_KEYS), "semi")),
            scan_fn,
            radius,
        )

    n_fixes = F.sum("n")
    return (
        partial_stays.rows.groupBy(*TRAJECTORY_KEYS, "second", "x", "y")
        .agg(
            F.max("last_second").alias("last_second"),
            (F.col("x") + F.sum("sum_dx") / n_fixes).alias("mean_x"),
            (F.col("y") + F.sum("sum_dy") / n_fixes).alias("mean_y"),
            n_fixes.alias("n_fixes"),
        )
        .select(
            *TRAJECTORY_KEYS,
            from_epoch_seconds(F.col("second")).alias("arrive_ts"),
            from_epoch_seconds(F.col("last_second")).alias("leave_ts"),
            F.col("mean_x").alias("x"),
            F.col("mean_y").alias("y"),
            "n_fixes",
        )
    )


def _rescan_until_converged(
    partial_stays: IterationCheckpoint,
    chunks: DataFrame,
    scan_fn: GroupScan,
    radius: float,
) -> None:
    """Rescan chunks until each one starts with the anchor propagated from its predecessor."""
    keys = list(CHUNK_KEYS)
    extents = materialize(chunks.where("own").groupBy(*keys).agg(*bounding_rect()))
    previous_anchors = chunks.drop("own").limit(0)
    while True:
        outgoing_anchors = partial_stays.rows.where("runs_on").select(
            *keys, "second", "x", "y"
        )
        incoming_anchors = materialize(
            extents.join(outgoing_anchors, keys, "left")
            .groupBy(*TRAJECTORY_KEYS)
            .applyInPandas(lambda pdf: _propagate_anchors(pdf, radius), _ANCHOR_SCHEMA)
        )
        stale_keys = (
            incoming_anchors.exceptAll(previous_anchors)
            .union(previous_anchors.exceptAll(incoming_anchors))
            .select(*keys)
        )
        if stale_keys.isEmpty():
            return
        with_anchors = chunks.unionByName(
            incoming_anchors.withColumn("own", F.lit(False))
        )
        rescanned = map_chunks(
            with_anchors.join(stale_keys, keys, "semi"), scan_fn, _PARTIAL_STAY_SCHEMA
        )
        partial_stays.replace(
            partial_stays.rows.join(stale_keys, keys, "anti").unionByName(rescanned)
        )
        previous_anchors = incoming_anchors


def _propagate_anchors(extents: pd.DataFrame, radius: float) -> pd.DataFrame:
    """Return the anchor that is active at the start of each chunk, if any.

    An anchor carries over any chunk whose bounding box lies entirely within ``radius`` of it.
    """
    incoming_anchors, anchor = [], None
    for chunk in extents.sort_values("chunk").itertuples():
        if anchor is not None:
            incoming_anchors.append(
                (
                    chunk.id,
                    chunk.oid,
                    chunk.chunk,
                    int(anchor.second),
                    anchor.x,
                    anchor.y,
                )
            )
            dx = max(chunk.max_x - anchor.x, anchor.x - chunk.min_x)
            dy = max(chunk.max_y - anchor.y, anchor.y - chunk.min_y)
            if dx * dx + dy * dy <= radius * radius:
                continue
        anchor = None if pd.isna(chunk.second) else chunk
    return _to_pandas(incoming_anchors, _ANCHOR_SCHEMA)


def _scan(
    points: pa.Table, starts: np.ndarray, radius: float, min_seconds: int
) -> Iterator[Columns]:
    """Yield the partial stays in a batch of complete chunks.

    If a chunk's first row has ``own`` set to false, it is the anchor propagated to that chunk.
    """
    second, x, y, is_owned = (
        points[name].to_numpy() for name in ("second", "x", "y", "own")
    )
    keys = np.column_stack([points[name] for name in CHUNK_KEYS])
    chunk_sizes = np.diff(starts, append=len(points))
    chunk_end = np.repeat(starts + chunk_sizes, chunk_sizes)

    def is_within_radius(anchor, indices):
        dx = x[indices] - x[anchor]
        dy = y[indices] - y[anchor]
        return dx * dx + dy * dy <= radius * radius

    def find_run_end(anchor: int) -> int:
        offset, stride = anchor + 1, 64
        while offset < chunk_end[anchor]:
            in_radius = is_within_radius(
                anchor, slice(offset, min(offset + stride, chunk_end[anchor]))
            )
            if not in_radius.all():
                return offset + in_radius.argmin()
            offset, stride = offset + stride, stride * 2
        return chunk_end[anchor]

    # A run is a stay if it includes `required_idx`, the first point at least min_seconds later.
    elapsed = np.cumsum(np.diff(second, prepend=second[0]).clip(0, min_seconds))
    required_idx = np.searchsorted(elapsed, elapsed + min_seconds)
    incoming_anchors = starts[~is_owned[starts]]
    required_idx[incoming_anchors] = incoming_anchors
    candidates = np.flatnonzero(is_owned & (required_idx < chunk_end))

    partial_stays, cursor = [], 0
    for anchor in np.union1d(
        incoming_anchors,
        candidates[is_within_radius(candidates, required_idx[candidates])],
    ):
        if anchor < cursor or (end := find_run_end(anchor)) <= required_idx[anchor]:
            continue
        cursor = end
        run = anchor + np.flatnonzero(is_owned[anchor:end])
        if run.size:
            anchor_fields = (*keys[anchor], second[anchor], x[anchor], y[anchor])
            offset_sums = ((x[run] - x[anchor]).sum(), (y[run] - y[anchor]).sum())
            partial_stays.append(
                (
                    *anchor_fields,
                    second[run[-1]],
                    run.size,
                    *offset_sums,
                    not is_owned[end - 1],
                )
            )
    if partial_stays:
        yield _to_pandas(partial_stays, _PARTIAL_STAY_SCHEMA)


def _to_pandas(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(
        rows, columns=[field.split()[0] for field in schema.split(", ")]
    )
