"""Exact radius aggregations that avoid materializing every neighbour pair.

*Probes* are the distinct query rows, and *points* are the rows aggregated around them. Both need
finite ``x`` and ``y`` and are scanned twice, so expensive inputs should be materialized.

For sparse data, a grid join followed by an aggregation is fastest. In dense areas the pair count
grows quadratically; when the join plan indicates this, the cells are delegated to
:mod:`trailgrid.operators.crowded_cells`, which aggregates most pairs in bulk. Cells too large for
one task are first partitioned spatially by :mod:`trailgrid.operators.hot_cells`. All strategies
return the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.functions.geometry import (
    cell,
    encode_cell_key,
    distance,
    point,
    rect_from_point,
    within_distance,
)
from trailgrid.model import pad_radius, require_positive
from trailgrid.operators.crowded_cells import (
    compute_partial_owner_weights,
    compute_partial_weights,
)
from trailgrid.operators.grid import (
    GRID_KEY,
    NARROW_CELL_RADII,
    WIDE_CELL_RADII,
    estimate_grid_joins,
    plan_grid_join,
    explode_to_grid_cells,
    assign_grid_cell,
    explode_adjacent_cells,
)
from trailgrid.operators.hot_cells import (
    plan_nearest_other_join,
    plan_tiled_radius_join,
)
from trailgrid.operators.skew import (
    BalancedJoin,
    JoinEstimate,
    join_summary,
    sample_by_weight,
    sample_join_sides,
)
from trailgrid.sources.scratch import materialize

# Above this many candidate pairs per shuffled row, bulk aggregation is faster than pairwise checks.
CROWDED_PAIRS_PER_ROW = 50

# Above this threshold, wide cells would be so large that they would need to be split again.
_WIDEN_BELOW_PAIRS_PER_ROW = 500


def sum_weights_within_radii(
    probes: DataFrame,
    points: DataFrame,
    radii: Sequence[float],
    *,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
    largest: bool = False,
    maxima: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Sum the positive integer ``weight`` of the points within each radius of each probe.

    ``on`` lists additional equi-join keys, and ``by`` lists point columns to group by. The result
    has the probe columns, ``by``, ``radius`` and ``nearby``; combinations with no points in range
    are omitted. With ``largest``, the maximum weight is returned instead of the sum. ``maxima``
    lists additional positive integer point columns whose maximum within the radius is computed in
    the same join and added to the result.

    Set ``stored`` when the result is read one radius at a time. The aggregates are materialized
    with one column per radius, so a filter on ``radius`` prunes the other columns.
    """
    radii = sorted(set(radii))
    require_positive("the number of radii", len(radii))
    for radius in radii:
        require_positive("radius", radius)

    points = points.select("x", "y", "weight", *maxima, *on, *by)
    join = _plan_neighbour_join(
        probes,
        points,
        sample_join_sides(probes, points, ["x", "y", *on]),
        radii[-1],
        on,
    )
    agg_funcs = {"weight": F.max if largest else F.sum, **dict.fromkeys(maxima, F.max)}
    measures = {
        f"{name}_{i}": (name, radius)
        for name in agg_funcs
        for i, radius in enumerate(radii)
    }
    if join.is_quadratic:
        tiled_join = plan_tiled_radius_join(
            probes, points, radii, on, by, agg_funcs["weight"], maxima
        )
        partials = compute_partial_weights(tiled_join, radii, by, largest, maxima)
    elif is_dense_join(join):
        partials = compute_partial_weights(join, radii, by, largest, maxima)
    else:
        partials = _join_neighbours(join, radii[-1], list(agg_funcs), by).withColumns(
            {
                measure: F.when(
                    within_distance(point(), point("member_"), radius),
                    F.col(f"member_{name}"),
                )
                for measure, (name, radius) in measures.items()
            }
        )
    group_keys = [*probes.columns, *by]
    totals = partials.groupBy(*group_keys).agg(
        *(
            agg_funcs[name](measure).alias(measure)
            for measure, (name, _) in measures.items()
        )
    )
    columns_per_radius = [
        [
            F.lit(radius).alias("radius"),
            F.col(f"weight_{i}").alias("nearby"),
            *(F.col(f"{name}_{i}").alias(name) for name in maxima),
        ]
        for i, radius in enumerate(radii)
    ]
    if stored:
        totals = materialize(totals)
        unpivoted = reduce(
            DataFrame.union,
            (totals.select(*group_keys, *columns) for columns in columns_per_radius),
        )
    else:
        unpivoted = totals.select(
            *group_keys, F.inline(F.array(*map(F.struct, columns_per_radius)))
        )
    return unpivoted.filter(F.col("nearby") > 0)


def sum_weights_within_radius(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    *,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
    largest: bool = False,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`sum_weights_within_radii` for a single radius and drop the ``radius`` column."""
    totals = sum_weights_within_radii(
        probes, points, [radius], on=on, by=by, largest=largest, maxima=maxima
    )
    return totals.drop("radius")


def sum_weights_broadcast(
    probes: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Compute :func:`sum_weights_within_radius` for a probe table known to be small.

    The probes are broadcast to avoid shuffling the points.
    """
    probe_cells = explode_to_grid_cells(
        probes, rect_from_point(point()).grown(radius), radius
    )
    point_cells = assign_grid_cell(points, radius).select(
        GRID_KEY, F.struct("x", "y", "weight").alias("member")
    )
    return (
        point_cells.join(F.broadcast(probe_cells), GRID_KEY)
        .filter(within_distance(point(), point("member."), radius))
        .groupBy(*probes.columns)
        .agg(F.sum("member.weight").alias("nearby"))
    )


def sum_weights_by_owner(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    match_keys: dict[str, Sequence[str]],
    other: str,
) -> DataFrame:
    """Sum the ``weight`` of the points within ``radius`` of each probe.

    Every probe must have a point at the same position. ``match_keys`` maps each output sum to the
    bigint columns on which a point must match the probe. ``nearest_other`` is the distance to the
    nearest point in range with a different value in the bigint column ``other``, or null.

    The join is planned from the points alone, using ``weight`` to estimate the number of probes at
    each position. Each probe is assigned to one cell, and the surrounding points are replicated
    to that cell.
    """
    label_cols = sorted({other}.union(*match_keys.values()))
    points = points.select("x", "y", "weight", *label_cols)
    join = _plan_neighbour_join(
        points, probes, sample_by_weight(points), radius
    ).swapped()

    def matches_on(columns: Sequence[str]) -> Column:
        conditions = (F.col(f"member_{name}") == F.col(name) for name in columns)
        return reduce(and_, conditions, F.lit(True))

    if join.is_quadratic:
        nearest_join = plan_nearest_other_join(probes, points, radius, other)
        partials = compute_partial_owner_weights(nearest_join, radius, {}, other)
        for name, columns in match_keys.items():
            sums = sum_weights_within_radius(probes, points, radius, on=columns)
            sums = sums.withColumnRenamed("nearby", name)
            partials = partials.unionByName(sums, allowMissingColumns=True)
    elif is_dense_join(join):
        partials = compute_partial_owner_weights(join, radius, match_keys, other)
        if not join.is_split:
            # Each probe was joined to all its points in one cell, so no final aggregation is needed.
            return partials.select(*probes.columns, *match_keys, "nearest_other")
    else:
        distance_to_other = F.when(
            ~matches_on([other]), distance(point(), point("member_"))
        )
        sums = {
            name: F.when(matches_on(match_keys[name]), F.col("member_weight"))
            for name in match_keys
        }
        pairs = _join_neighbours(join, radius, ["weight", *label_cols])
        partials = pairs.withColumns({**sums, "nearest_other": distance_to_other})
    return partials.groupBy(*probes.columns).agg(
        *(F.sum(name).alias(name) for name in match_keys),
        F.min("nearest_other").alias("nearest_other"),
    )


def add_weight_upper_bound(
    probes: DataFrame, points: DataFrame, radius: float, name: str
) -> DataFrame:
    """Add a cheap upper bound on :func:`sum_weights_within_radius` as column ``name``.

    The bound is the total weight in the 3x3 block of cells around each probe.
    """
    cell_size = pad_radius(radius)
    cell_weights = points.groupBy(*cell(cell_size)).agg(F.sum("weight").alias("weight"))
    by_adjacent_cell = explode_adjacent_cells(cell_weights).groupBy(
        encode_cell_key(point("adjacent_")).alias(GRID_KEY)
    )
    block_weights = by_adjacent_cell.agg(F.sum("weight").alias(name))
    joined = join_summary(
        assign_grid_cell(probes, cell_size), block_weights, [GRID_KEY], "left"
    )
    return joined.select(*probes.columns, F.coalesce(name, F.lit(0)).alias(name))


def _plan_neighbour_join(
    left: DataFrame,
    right: DataFrame,
    sample: DataFrame,
    radius: float,
    on: Sequence[str] = (),
) -> BalancedJoin:
    """Plan the grid join, using wide cells for moderately dense data.

    Wide cells halve the shuffle and add little cost to bulk aggregation.
    """
    narrow_estimate, wide_estimate = estimate_grid_joins(
        sample, radius, on, [NARROW_CELL_RADII, WIDE_CELL_RADII]
    )
    if (
        is_dense_join(narrow_estimate)
        and narrow_estimate.pairs_per_row < _WIDEN_BELOW_PAIRS_PER_ROW
    ):
        return plan_grid_join(
            left, right, radius, on, cell_radii=WIDE_CELL_RADII, estimate=wide_estimate
        )
    return plan_grid_join(left, right, radius, on, estimate=narrow_estimate)


def is_dense_join(join: BalancedJoin | JoinEstimate) -> bool:
    """Return whether the join has too many candidate pairs to check individually."""
    return join.pairs_per_row > CROWDED_PAIRS_PER_ROW


def _join_neighbours(
    join: BalancedJoin,
    radius: float,
    value_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the right rows within ``radius``.

    The right side's ``x, y`` and ``value_cols`` are prefixed with ``member_``.
    """
    prefixed_cols = (
        F.col(name).alias(f"member_{name}") for name in ("x", "y", *value_cols)
    )
    neighbours = join.right.select(*join.keys, *by, *prefixed_cols)
    return (
        join._replace(right=neighbours)
        .pairs()
        .filter(within_distance(point(), point("member_"), radius))
    )
