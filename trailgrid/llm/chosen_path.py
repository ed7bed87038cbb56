"""Candidate generation for the chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket is split by the tokens its sets have at
sampled positions of the MinHash sketch. This is done twice, so a pair at the threshold is expected
to collide in one child bucket, while less similar pairs are pruned. Splitting stops when a bucket
is small enough for brute force, or so uniform that splitting would not shrink it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.llm.batches import map_batches, get_data_and_offsets
from trailgrid.llm.documents import no_broadcast
from trailgrid.llm.linking import drop_singleton_buckets
from trailgrid.llm.shingles import SKETCH_TOKENS, TOKEN_TYPE
from trailgrid.llm.staging import staged, staged_step
from trailgrid.operators.components import compute_component_labels

BRUTE_FORCE_SETS = 256
# The initial run count assumes this depth; more runs are added if the recursion goes deeper.
EXPECTED_DEPTH = 4
PARITY_BITS = 64

_BRANCHING_FACTOR = 2
_UNIFORM_THRESHOLD_RATIO = 0.9


@dataclass(frozen=True)
class ChosenPathPlan:
    """Search parameters for finding a pair at ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    @property
    def tokens_per_split(self) -> int:
        return max(
            n for n in range(1, 17) if _BRANCHING_FACTOR * self.threshold**n >= 1
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching sketch tokens to keep a pair; uses up to half the allowed miss rate."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 2)
        )

    def runs(self, depth: int) -> int:
        """Return the number of independent runs that reach the recall if none exceeds ``depth``."""
        collision_prob = (
            np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        ) ** self.tokens_per_split
        survival_prob = (np.arange(SKETCH_TOKENS + 1) >= self.min_agreement).astype(
            float
        )
        for _ in range(depth):
            survival_prob = (
                1 - (1 - collision_prob * survival_prob) ** _BRANCHING_FACTOR
            )
        agreement_pmf, n_runs = self._agreements(), 1
        while agreement_pmf @ (1 - survival_prob) ** n_runs > 1 - self.recall:
            n_runs += 1
        return n_runs

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the matching sketch token count for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


@staged_step
def candidate_families(sets: DataFrame, plan: ChosenPathPlan) -> DataFrame:
    """Return overlapping candidate groups (families) as ``family, node`` rows.

    Any similar pair shares a family with high probability. ``sets`` has the columns ``node``,
    ``sketch`` and ``parity``, which holds the lowest bit of each of the first sketch tokens.
    """
    small_dfs = []
    uniform_dfs = []
    completed_runs = 0
    depth = EXPECTED_DEPTH
    while completed_runs < plan.runs(depth):
        run_ids = F.sequence(F.lit(completed_runs + 1), F.lit(plan.runs(depth)))
        completed_runs = plan.runs(depth)
        root_buckets = sets.select("node", "sketch", F.explode(run_ids).alias("bucket"))
        for level, (level_small, level_uniform) in enumerate(
            _split_recursively(root_buckets, sets, plan), start=1
        ):
            small_dfs.append(level_small)
            uniform_dfs += level_uniform
            depth = max(depth, level)
    small_families = _compare_sketches(
        reduce(DataFrame.union, small_dfs), sets, plan.min_agreement
    )
    return reduce(DataFrame.union, uniform_dfs, small_families).distinct()


def _split_recursively(
    members: DataFrame, sets: DataFrame, plan: ChosenPathPlan
) -> Iterator[tuple[DataFrame, list[DataFrame]]]:
    """Yield the ``bucket, node`` rows of each level's small buckets and any uniform buckets."""
    is_large = F.col("n_members") > BRUTE_FORCE_SETS
    while True:
        children = F.array(
            *(_child_bucket(n, plan.tokens_per_split) for n in range(_BRANCHING_FACTOR))
        )
        members = staged(
            drop_singleton_buckets(
                members.select("node", F.explode(children).alias("bucket"))
            )
        )
        small_buckets = members.filter(~is_large).select("bucket", "node")
        if not members.filter(is_large).count():
            yield small_buckets, []
            return
        is_uniform = (
            _estimate_mean_similarity() >= _UNIFORM_THRESHOLD_RATIO * plan.threshold
        )
        parities = members.filter(is_large).join(sets.select("node", "parity"), "node")
        large_buckets = staged(
            parities.groupBy("bucket").agg(is_uniform.alias("uniform"))
        )
        yield small_buckets, [
            members.join(large_buckets.filter("uniform"), "bucket").select(
                "bucket", "node"
            )
        ]
        buckets_to_split = large_buckets.filter(~F.col("uniform"))
        if not buckets_to_split.count():
            return
        members = members.join(buckets_to_split, "bucket").join(
            no_broadcast(sets.select("node", "sketch")), "node"
        )


def _child_bucket(branch: int, n_tokens: int) -> Column:
    hashes = (F.xxhash64("bucket", F.lit(branch), F.lit(n)) for n in range(n_tokens))
    positions = (
        F.pmod(hash_value, F.lit(SKETCH_TOKENS)).cast("int") for hash_value in hashes
    )
    token_size = TOKEN_TYPE.itemsize
    tokens = (
        F.substring("sketch", position * token_size + 1, token_size)
        for position in positions
    )
    return F.xxhash64("bucket", F.lit(branch), *tokens)


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise Jaccard similarity without enumerating the pairs."""
    bit_biases = [
        2 * F.avg(F.getbit("parity", F.lit(bit))) - 1 for bit in range(PARITY_BITS)
    ]
    return (
        F.aggregate(F.array(*bit_biases), F.lit(0.0), lambda acc, x: acc + x * x)
        / PARITY_BITS
    )


def _compare_sketches(
    members: DataFrame, sets: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare sketches pairwise within each small bucket, deduplicating buckets across runs."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            families = []
            for bucket in batch["sets"]:
                nodes, sketches = bucket.values.flatten()
                tokens = (
                    get_data_and_offsets(sketches)[0]
                    .view(TOKEN_TYPE)
                    .reshape(-1, SKETCH_TOKENS)
                )
                is_similar = (tokens[:, None] == tokens).sum(
                    axis=2, dtype=np.uint8
                ) >= min_agreement
                roots = compute_component_labels(
                    np.array(np.nonzero(is_similar)), len(tokens)
                )
                family_roots = np.flatnonzero(np.bincount(roots) > 1)
                families += [
                    np.sort(nodes.to_numpy()[roots == root]) for root in family_roots
                ]
            yield pa.record_batch({"nodes": pa.array(families, pa.list_(pa.int64()))})

    def explode_families(groups: DataFrame) -> DataFrame:
        keyed_df = groups.withColumn("family", F.xxhash64("nodes"))
        return keyed_df.select("family", F.explode("nodes").alias("node"))

    buckets = members.groupBy("bucket").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    bucket_sketches = (
        explode_families(buckets.select("nodes").distinct())
        .join(no_broadcast(sets.select("node", "sketch")), "node")
        .groupBy("family")
        .agg(F.collect_list(F.struct("node", "sketch")).alias("sets"))
    )
    return explode_families(
        map_batches(bucket_sketches, compare_batches, "nodes array<bigint>")
    )
