"""Distance joins that use bitmasks to aggregate 64 positions at a time.

Queries such as "count the distinct trajectories near each position" need one row per position and
trajectory, which in dense areas is almost as many rows as there are neighbour pairs. To avoid this,
positions are sorted along a Hilbert curve and grouped into *packs* of up to 64, with one bit per
position. The matches within a pack are encoded as a single *mask*; masks are combined with
``bit_or`` and unpacked only at the end. A bounding-box check handles points that are in range of
all or none of a pack, and in dense cells the points sharing a label are pre-aggregated before any
rows are emitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trailgrid.functions.curve import with_hilbert_index
from trailgrid.functions.geometry import (
    bounding_rect,
    is_near_segment,
    point,
    rect_from_columns,
    rect_from_point,
    rect_from_corners,
    min_squared_distance,
    max_squared_distance,
    within_distance,
)
from trailgrid.model import require_positive
from trailgrid.operators.crowded_cells import compute_partial_masks
from trailgrid.operators.grid import (
    GRID_KEY,
    plan_grid_join,
    assign_grid_cell,
    join_segments_to_points,
)
from trailgrid.operators.neighbourhood import is_dense_join
from trailgrid.session import repartition_by_row_count
from trailgrid.sources.scratch import materialize

# Composite key that identifies a pack.
PACK_KEYS = ("pack_no", "pack_cell")

_MASK_BITS = 64
_CURVE_BITS = 12
# Approximate cost of a point-pack comparison relative to a point-point comparison.
_PAIR_COST = 16


class BitmaskIndex:
    """Index that assigns each distinct row a pack (``PACK_KEYS``) and a ``bit`` within it.

    The assignments are stored in ``slots``. ``rows`` must also have the columns ``GRID_KEY`` and
    ``on_curve``. A pack is a run of consecutive rows in curve order within one cell.
    """

    def __init__(self, rows: DataFrame):
        self._columns = [
            name for name in rows.columns if name not in (GRID_KEY, "on_curve")
        ]
        self.slots = materialize(
            rows.orderBy(GRID_KEY, "on_curve", *self._columns)
            .withColumn("number", F.monotonically_increasing_id())
            .select(
                F.expr(f"number div {_MASK_BITS}").alias("pack_no"),
                F.col(GRID_KEY).alias("pack_cell"),
                *self._columns,
                F.expr(f"shiftleft(1L, int(number % {_MASK_BITS}))").alias("bit"),
            )
        )

    def unpack(self, masks: DataFrame) -> DataFrame:
        """Expand ``PACK_KEYS`` and ``mask`` into the indexed rows whose bits are set."""
        is_set = F.col("mask").bitwiseAND(F.col("bit")) != 0
        return (
            masks.join(self.slots, list(PACK_KEYS))
            .filter(is_set)
            .drop(*PACK_KEYS, "mask", "bit")
        )

    def totals(self, *partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the last column of each partial aggregate by indexed row and ``by``.

        A sum is 0 if its partial aggregate has no rows for that group.
        """
        value_cols = [partial.columns[-1] for partial in partials]
        unioned = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), partials
        )
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in value_cols)
        return self.unpack(unioned).groupBy(*self._columns, *by).agg(*sums)


class SpatialBitmaskIndex(BitmaskIndex):
    """Bitmask index over distinct rows with finite ``x, y``, for queries with a fixed ``radius``.

    The other side of a join is scanned twice, so it should be materialized if expensive.
    """

    def __init__(self, positions: DataFrame, radius: float):
        require_positive("radius", radius)
        self._radius = radius
        self._cell_size = 2.0 * radius

        position_cells = assign_grid_cell(positions, self._cell_size)
        resolution = 2 * self._cell_size / 2**_CURVE_BITS
        super().__init__(
            with_hilbert_index(position_cells, "on_curve", resolution, _CURVE_BITS)
        )
        pack_summary = F.struct(
            F.min("x").alias("x"), F.min("y").alias("y"), F.bit_or("bit").alias("bit")
        )
        self._packs = self.slots.groupBy(*PACK_KEYS).agg(
            *bounding_rect(),
            F.collect_list(F.struct("x", "y", "bit")).alias("members"),
            F.array(pack_summary).alias("stand_in"),
        )

    def reached_by(self, points: DataFrame, label_cols: Sequence[str]) -> DataFrame:
        """Return a ``mask`` per pack and label of the positions near any point with that label.

        In dense cells, each label's masks are merged as they are computed, without emitting a row
        per point. The per-cell masks are counted to size the partitions for the final merge.
        Merging the result again by only the last label needs no additional shuffle.
        """
        points = points.select("x", "y", *label_cols)
        join = plan_grid_join(
            self.slots.select(*PACK_KEYS, "x", "y", "bit"), points, self._radius
        )
        if is_dense_join(join):
            cell_masks = compute_partial_masks(
                join, self._radius, PACK_KEYS, label_cols
            )
        else:
            renamed_points = join.right.withColumnsRenamed({"x": "at_x", "y": "at_y"})
            pairs = (
                join._replace(right=renamed_points)
                .pairs()
                .withColumnRenamed("bit", "mask")
            )
            matches = pairs.filter(within_distance(point("at_"), point(), self._radius))
            cell_masks = merge_masks(matches, [*join.keys, *label_cols]).drop(
                *join.keys
            )
        cell_masks = materialize(cell_masks)
        return merge_masks(
            repartition_by_row_count(
                cell_masks, [*PACK_KEYS, *label_cols[-1:]], cell_masks.count()
            ),
            label_cols,
        )

    def along(self, segments: DataFrame) -> DataFrame:
        """Join segments to the ``PACK_KEYS`` and ``mask`` of the positions within the radius.

        Segments run from ``x, y`` to ``end_x, end_y``. ``near_start`` indicates whether the masked
        positions are also within the radius of the segment's start point.
        """
        bbox = rect_from_columns()
        centres = {
            "mid_x": (bbox.min_x + bbox.max_x) / 2,
            "mid_y": (bbox.min_y + bbox.max_y) / 2,
        }
        search_radius = self._radius + 0.75 * self._cell_size
        pairs = join_segments_to_points(
            segments,
            self._packs.withColumns(centres),
            search_radius,
            "mid_",
            _PAIR_COST,
        )
        start = point()
        end = point("end_")
        member = point("member.")
        return (
            self._opened(
                pairs, min_squared_distance(rect_from_corners(start, end), bbox)
            )
            .filter(is_near_segment(member, start, end, self._radius))
            .withColumn("near_start", within_distance(start, member, self._radius))
            .select(
                *segments.columns,
                *PACK_KEYS,
                F.col("member.bit").alias("mask"),
                "near_start",
            )
        )

    def _opened(self, pairs: DataFrame, min_distance_sq: Column) -> DataFrame:
        """Explode the packs in range into one row per ``member``.

        A pack that lies entirely within the radius of ``x, y`` yields a single summary row instead.
        """
        radius_sq = self._radius * self._radius
        is_fully_covered = (
            max_squared_distance(rect_from_point(point()), rect_from_columns())
            <= radius_sq
        )
        members = F.when(is_fully_covered, F.col("stand_in")).otherwise(
            F.col("members")
        )
        return pairs.filter(min_distance_sq <= radius_sq).withColumn(
            "member", F.explode(members)
        )


def is_slot_set(slot: Row) -> Column:
    """Return whether a row's mask includes ``slot``, a row of ``BitmaskIndex.slots``."""
    in_pack = (F.col("pack_no") == slot.pack_no) & (
        F.col("pack_cell") == slot.pack_cell
    )
    return in_pack & (F.col("mask").bitwiseAND(slot.bit) != 0)


def merge_masks(masks: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Combine masks with a bitwise OR into one ``mask`` per pack and label."""
    return masks.groupBy(*PACK_KEYS, *label_cols).agg(F.bit_or("mask").alias("mask"))


def count_distinct_labels(
    masks: DataFrame, label_cols: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return partial counts of distinct labels per position, for :meth:`BitmaskIndex.totals`."""
    merged = merge_masks(masks, [*by, *label_cols])
    return merged.groupBy(*PACK_KEYS, *by, "mask").agg(F.count("*").alias(output_col))
