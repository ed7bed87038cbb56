"""Recommend POIs to objects based on the POIs at which their trajectories end."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.city import NEAR_RADIUS
from trailgrid.functions.curve import with_hilbert_index
from trailgrid.learning.holdout import HOLDOUT_FOLDS, is_held_out
from trailgrid.operators.cleaning import (
    get_poi_locations,
    get_distinct_poi_positions,
    filter_timestamped_fixes,
    aggregate_by_position,
)
from trailgrid.operators.grid import GRID_KEY, assign_grid_cell
from trailgrid.operators.groups import Columns, map_groups
from trailgrid.operators.nearest import find_nearest_sites
from trailgrid.operators.neighbourhood import sum_weights_within_radius
from trailgrid.operators.ranking import repeat_rows, top_k_per_group, add_global_rank
from trailgrid.operators.sequence import get_last_positions
from trailgrid.operators.skew import join_summary
from trailgrid.session import estimate_num_partitions
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

_PAIR = ["oid", "poi_id"]
# Weight of the distance-based prior, as a pseudo-count of visitors.
_PRIOR_VISITORS = 2.0
_COMMUNITIES_PER_OBJECT = 8

# A block is a range of POIs along a Hilbert curve, split further where visitor counts are high.
BLOCK_POIS, BLOCK_VISITORS = 1024, 200_000
# Approximate limit on the number of unaggregated votes held in memory at once.
MAX_VOTES = 1_000_000
_BLOCK_KEY = ["run", "part"]
_CURVE_METRES, _CURVE_BITS = 4.0, 12


def find_visited_pois(
    fixes: DataFrame, pois: DataFrame, radius: float = NEAR_RADIUS
) -> DataFrame:
    """Return ``oid, poi_id`` for each POI near which one of the object's trajectories ends."""
    poi_locations = get_poi_locations(pois)
    destinations = materialize(
        aggregate_by_position(
            get_last_positions(filter_timestamped_fixes(fixes)), "oid"
        )
    )
    visitors = sum_weights_within_radius(
        get_distinct_poi_positions(pois), destinations, radius, by=["oid"]
    )
    return poi_locations.join(visitors, ["x", "y"]).select(*_PAIR)


def recommend_top_k(
    visits: DataFrame, pois: DataFrame, k: int = 10, neighbours: int = 20
) -> DataFrame:
    """Return ``oid, place, poi_id`` for each object's top ``k`` unvisited POIs among ``visits``.

    The score is the sum of two components. Objects with overlapping visits vote for all their other
    POIs, regardless of distance. Each visited POI also votes for its nearest ``neighbours``, which
    covers objects that are not similar to any other. Short lists are backfilled by popularity.
    """
    visits = materialize(visits)
    visitor_counts = visits.groupBy("poi_id").agg(F.count("*").alias("n_visitors"))
    ranked_pois = add_global_rank(
        visitor_counts.join(get_poi_locations(pois), "poi_id"),
        [F.desc("n_visitors"), "poi_id"],
    )

    # If an object has visited n POIs, the top n + k of any ranking include k unvisited ones.
    candidate_limits = materialize(
        visits.groupBy("oid").agg((F.count("*") + k).alias("depth"))
    )
    popular_pois = (
        repeat_rows(candidate_limits, F.col("depth"), "rank")
        .join(ranked_pois, "rank")
        .select(*_PAIR, "rank")
    )
    candidates = (
        _compute_community_scores(visits, candidate_limits)
        .unionByName(_compute_neighbour_scores(visits, ranked_pois, neighbours))
        .unionByName(popular_pois, allowMissingColumns=True)
        .groupBy(*_PAIR)
        .agg(F.round(F.sum("score"), 9).alias("score"), F.min("rank").alias("rank"))
        .join(visits, _PAIR, "anti")
    )
    sort_order = [F.desc_nulls_last("score"), F.asc_nulls_last("rank"), "poi_id"]
    return top_k_per_group(candidates, ["oid"], sort_order, k).select(
        "oid", "place", "poi_id"
    )


def _compute_community_scores(
    visits: DataFrame, candidate_limits: DataFrame
) -> DataFrame:
    """Score POIs by collaborative filtering with MinHash clustering (Das et al., 2007).

    Every visit is counted. Two objects share a community with probability equal to the Jaccard
    similarity of their POI sets. Each community ranks all POIs of its members and recommends the
    top of that ranking to each member, so POI pairs are never generated.
    """
    minhashes = (
        F.min(F.xxhash64("poi_id", F.lit(seed)))
        for seed in range(_COMMUNITIES_PER_OBJECT)
    )
    members = visits.groupBy("oid").agg(F.array(*minhashes).alias("communities"))
    members = materialize(
        members.select("oid", F.explode("communities").alias("community"))
    )
    community_sizes = members.groupBy("community").agg(F.count("*").alias("n_members"))
    clustered_members = join_summary(
        members, community_sizes.filter(F.col("n_members") > 1), ["community"]
    )

    score = (
        F.count("*") / (F.col("n_members") + _PRIOR_VISITORS) / _COMMUNITIES_PER_OBJECT
    )
    rankings = visits.join(clustered_members, "oid").groupBy(
        "community", "n_members", "poi_id"
    )
    rankings = add_global_rank(
        rankings.agg(score.alias("score")), ["community", F.desc("score"), "poi_id"]
    )
    rank_ranges = rankings.groupBy("community").agg(
        F.min("rank").alias("head"), F.count("*").alias("length")
    )
    member_ranges = join_summary(
        clustered_members.join(candidate_limits, "oid"), rank_ranges, ["community"]
    )
    return (
        repeat_rows(member_ranges, F.least("depth", "length"), "step")
        .select("oid", (F.col("head") + F.col("step")).alias("rank"))
        .join(rankings, "rank")
        .select(*_PAIR, "score")
    )


def _compute_neighbour_scores(
    visits: DataFrame, ranked_pois: DataFrame, neighbours: int
) -> DataFrame:
    """Score each POI's neighbours by co-visitation rate, smoothed towards a distance-based prior.

    Nearby POIs share most of their neighbours, so a POI's visitors are shuffled once per block that
    needs them rather than once per neighbour, and votes are pre-aggregated within each block.
    """
    neighbour_pois = ranked_pois.withColumnRenamed("poi_id", "other")
    prior = F.exp(-F.col("distance") / NEAR_RADIUS) * _PRIOR_VISITORS
    links = materialize(
        find_nearest_sites(
            _assign_blocks(ranked_pois), neighbour_pois, "other", neighbours + 1
        )
        .filter(F.col("other") != F.col("poi_id"))
        .select(*_BLOCK_KEY, "poi_id", "other", prior.alias("prior"))
    )
    block_pois = links.select(
        *_BLOCK_KEY, F.explode(F.array("poi_id", "other")).alias("poi_id")
    ).distinct()
    block_rows = links.unionByName(
        visits.join(materialize(block_pois), "poi_id"), allowMissingColumns=True
    )
    num_partitions = estimate_num_partitions(
        visits.sparkSession, links.count() + visits.count()
    )
    schema = "oid bigint, poi_id bigint, score double"
    max_votes = MAX_VOTES

    def score_blocks(table: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise([*starts, len(table)]):
            yield from _sum_block_scores(table.slice(start, end - start), max_votes)

    return map_groups(block_rows, _BLOCK_KEY, (), score_blocks, schema, num_partitions)


def _assign_blocks(ranked_pois: DataFrame) -> DataFrame:
    """Return ``poi_id, x, y`` with the key columns of each POI's block."""
    gridded_pois = assign_grid_cell(ranked_pois, _CURVE_METRES * 2 ** (_CURVE_BITS - 1))
    ordered_pois = materialize(
        with_hilbert_index(gridded_pois, "on_curve", _CURVE_METRES, _CURVE_BITS)
        .orderBy(GRID_KEY, "on_curve", "poi_id")
        .select(
            "poi_id",
            "x",
            "y",
            "n_visitors",
            F.monotonically_increasing_id().alias("number"),
        )
    ).withColumn("run", F.expr(f"number div {BLOCK_POIS}"))
    cumulative_visitors = F.sum("n_visitors").over(
        Window.partitionBy("run").orderBy("number")
    )
    return ordered_pois.select(
        "run",
        F.floor(cumulative_visitors / BLOCK_VISITORS).alias("part"),
        "poi_id",
        "x",
        "y",
    )


def _sum_block_scores(block: pa.Table, max_votes: int) -> Iterator[Columns]:
    """Sum the votes over a block's links. The block must hold all visits to both ends of each."""
    links = block.filter(block["other"].is_valid())
    links = links.sort_by([("other", "ascending"), ("poi_id", "ascending")])
    visits = block.filter(block["other"].is_null())
    oids, oid_idx = np.unique(visits["oid"].to_numpy(), return_inverse=True)
    poi_ids, poi_idx = np.unique(visits["poi_id"].to_numpy(), return_inverse=True)
    source_idx, target_idx = (
        poi_ids.searchsorted(links[column].to_numpy()) for column in ("poi_id", "other")
    )

    # Encode each (POI, object) pair as one integer key, so a POI's visitors are contiguous once sorted.
    n_objects = len(oids)
    visit_keys = np.sort(poi_idx * n_objects + oid_idx)
    visit_offsets = visit_keys.searchsorted(source_idx * n_objects)
    n_visitors = np.bincount(poi_idx)[source_idx]
    vote_offsets = n_visitors.cumsum() - n_visitors
    prior = links["prior"].to_numpy()
    chunk_starts = np.flatnonzero(np.diff(vote_offsets // max_votes, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(links)]):
        link_idx = np.repeat(np.arange(start, end), n_visitors[start:end])
        offset_in_link = (
            vote_offsets[start] + np.arange(len(link_idx)) - vote_offsets[link_idx]
        )
        vote_keys = (
            target_idx[link_idx] * n_objects
            + visit_keys[visit_offsets[link_idx] + offset_in_link] % n_objects
        )
        is_visited = (
            visit_keys.take(visit_keys.searchsorted(vote_keys), mode="clip")
            == vote_keys
        )
        n_covisitors = np.bincount(link_idx[is_visited], minlength=len(links))
        affinity = (n_covisitors + prior) / (n_visitors + _PRIOR_VISITORS)
        pair_keys, pair_idx = np.unique(vote_keys[~is_visited], return_inverse=True)
        score = np.bincount(pair_idx, affinity[link_idx[~is_visited]])
        yield {
            "oid": oids[pair_keys % n_objects],
            "poi_id": poi_ids[pair_keys // n_objects],
            "score": score,
        }


def recommend_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten POIs to each object, holding out a fifth of the visits as a test set."""
    pois = read_table(spark, data_dir, "pois")
    visits = find_visited_pois(read_table(spark, data_dir, "fixes"), pois)
    split_key = F.col("oid") % HOLDOUT_FOLDS - F.col("poi_id") % HOLDOUT_FOLDS
    return recommend_top_k(visits.filter(~is_held_out(split_key)), pois)
