"""Exact nearest-neighbour join without a distance limit.

Sites are summarized by count and bounding box on a hierarchy of nested grids. Each probe cell is
joined with these summaries from the coarsest grid to the finest, and cells that are too far away
are pruned after each join. This leaves a few candidate cells per probe cell, in dense and sparse
regions alike. The search processes one row per cell, regardless of how many rows the cell holds.
Where sites are dense, cells are subdivided until each holds few of them.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgrid.functions.geometry import (
    Point,
    bounding_rect,
    cell,
    encode_cell_key,
    rect_from_columns,
    min_squared_distance,
    max_squared_distance,
)
from trailgrid.model import require_positive
from trailgrid.operators.crowded_cells import find_partial_nearest
from trailgrid.operators.ranking import top_k_per_group
from trailgrid.operators.skew import join_summary, plan_join
from trailgrid.sources.scratch import materialize

MAX_CELL_SITES = 4000

_BASE_CELL_SIZE = 2048.0
# The cells of each grid are 2 ** shift base cells wide. The coarsest grid is a single cell.
_LEVEL_SHIFTS = (17, 10, 6, 3, 0)
# Maximum number of times a base cell can be halved before its indices overflow the cell key.
_MAX_SPLIT_DEPTH = 12


def find_nearest_sites(
    probes: DataFrame, sites: DataFrame, site_id: str, k: int = 1
) -> DataFrame:
    """Find the ``k`` nearest sites for each of the distinct ``probes``; ties go to the smaller id.

    Both tables need finite ``x`` and ``y``, and ``site_id`` must be unique. The result has the
    probe's columns, the 1-based rank in ``place``, ``site_id`` and the ``distance``.
    """
    require_positive("k", k)
    probe_columns = probes.columns
    sites = materialize(
        top_k_per_group(sites, ["x", "y"], [site_id], k).select(site_id, "x", "y")
    )
    split_depth = F.least(
        F.ceil(F.log(4.0, F.count("*") / MAX_CELL_SITES)), F.lit(_MAX_SPLIT_DEPTH)
    )
    dense_cells = sites.groupBy(_cell_key(0).alias("base")).agg(
        split_depth.cast("int").alias("halvings")
    )
    dense_cells = dense_cells.filter(F.col("halvings") > 0)
    max_depth = dense_cells.agg(F.max("halvings")).first()[0] or 0

    probes = probes.withColumn("home", _cell_key(max_depth))
    if max_depth:
        probes = join_summary(
            probes.withColumn("base", _cell_key(0)), dense_cells, ["base"], "left"
        )
        excess_depth = max_depth - F.coalesce("halvings", F.lit(0))
        probes = probes.select(
            *probe_columns, _ancestor_key("home", excess_depth).alias("home")
        )
    probes = materialize(probes)
    sites = sites.withColumn("node", _cell_key(max_depth))

    shifts = [
        *(shift + max_depth for shift in _LEVEL_SHIFTS),
        *reversed(range(0, max_depth, 3)),
    ]
    candidate_cells = materialize(_find_candidate_cells(probes, sites, k, shifts))
    candidate_sites = candidate_cells.join(sites, "node").drop("node")
    join = plan_join(probes, candidate_sites, ["home"])
    nearest_df = find_partial_nearest(join, site_id, k)
    if join.is_split:
        nearest_df = top_k_per_group(nearest_df, probe_columns, ["squared", site_id], k)
    return nearest_df.select(
        *probe_columns, "place", site_id, F.sqrt("squared").alias("distance")
    )


def _find_candidate_cells(
    probes: DataFrame, sites: DataFrame, k: int, shifts: list[int]
) -> DataFrame:
    """Pair each probe cell ``home`` with every cell ``node`` that may hold its nearest sites."""
    site_cells = sites.groupBy("node").agg(*bounding_rect(), F.count("*").alias("size"))
    frontier = (
        probes.groupBy("home")
        .agg(F.struct(*bounding_rect()).alias("extent"), F.lit(math.inf).alias("bound"))
        .withColumn("node", _ancestor_key("home", shifts[0]))
    )
    for coarse_shift, fine_shift in pairwise(shifts):
        level_keys = _ancestor_key("node", coarse_shift).alias("parent"), _ancestor_key(
            "node", fine_shift
        ).alias("node")
        node_stats = site_cells.groupBy(*level_keys).agg(
            *bounding_rect(rect_from_columns()), F.sum("size").alias("size")
        )
        cell_pairs = frontier.withColumnRenamed("node", "parent").join(
            node_stats, "parent"
        )
        frontier = _prune_candidates(cell_pairs, k).select(
            "home", "extent", "bound", "node"
        )
    return frontier.select("home", "node")


def _prune_candidates(cell_pairs: DataFrame, k: int) -> DataFrame:
    """Drop nodes beyond ``bound``, the squared distance covering ``k`` sites for all of a cell's probes."""
    min_sq_distance = min_squared_distance(
        rect_from_columns("extent."), rect_from_columns()
    )
    max_sq_distance = max_squared_distance(
        rect_from_columns("extent."), rect_from_columns()
    )
    distance_window = Window.partitionBy("home").orderBy("span")
    cumulative_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_within_bound = F.col("gap") <= F.col("bound")
    return (
        cell_pairs.withColumns({"gap": min_sq_distance, "span": max_sq_distance})
        .filter(is_within_bound)
        .withColumn(
            "sure_span",
            F.when(F.sum("size").over(cumulative_window) >= k, F.col("span")),
        )
        .withColumn("bound", F.least("bound", F.min("sure_span").over(full_window)))
        .filter(is_within_bound)
    )


def _cell_key(depth: int) -> Column:
    """Return the row's cell key at ``depth``, clamping out-of-range positions to the edge cells."""
    half_width = 1 << (_LEVEL_SHIFTS[0] + depth - 1)
    cell_size = _BASE_CELL_SIZE / 2**depth
    indices = (
        F.greatest(F.least(i, F.lit(half_width - 1)), F.lit(-half_width))
        for i in cell(cell_size)
    )
    return encode_cell_key(Point(*(index + half_width for index in indices)))


def _ancestor_key(key_column: str, shift: Column | int) -> Column:
    """Return the enclosing coarser cell's key by clearing the low ``shift`` bits of both indices."""
    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(shift)) - 1
    return F.col(key_column).bitwiseAND(
        F.bitwise_not(F.shiftleft(low_bits, 32) + low_bits)
    )
