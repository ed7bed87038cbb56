"""Skew-aware equi-joins, for inputs where a few hot keys may account for most of the work.

Adaptive query execution (AQE) splits partitions by size in bytes, but the cost of a spatial join is
the *product* of a key's row counts on both sides. This module detects hot keys up front and splits
them into fragments: each side is salted into groups, and each combination of a left and a right
group forms one fragment. Every pair of rows is still joined exactly once, so the plan affects
performance but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trailgrid.session import create_local_dataframe, shuffle_partitions
from trailgrid.sources.scratch import materialize

# Keys with fewer pairs than this are not worth splitting for load balancing.
MIN_FRAGMENT_PAIRS = 20_000_000
# Approximate maximum rows per salt group; a key with more rows on either side is always split.
MAX_GROUP_ROWS = 500_000
# Above this many rows on both sides, splitting a key by its rows' values works better than salting.
MAX_DEALT_ROWS = 1_000_000
BROADCAST_ROWS = 200_000
# The salting plan is broadcast for up to this many large keys. Larger plans are joined as a table.
MAX_LISTED_KEYS = 100_000

# Upper bounds on the number of fragments and tasks per shuffle partition of the session.
_FRAGMENTS_PER_PARTITION = 2
_TASKS_PER_PARTITION = 4
_PAIRS_PER_TASK = 50_000_000
_PLANNING_SAMPLE_FRACTION = 0.05
# Shuffling and sorting one row takes about as long as comparing this many pairs.
_PAIRS_PER_ROW = 30


class BalancedJoin(NamedTuple):
    """Two DataFrames prepared for a join on ``keys``, with bounded work per join key."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    # Estimated number of pairs compared per shuffled row.
    pairs_per_row: float
    tasks: int
    # Whether a key exceeds MAX_DEALT_ROWS on both sides, so replication grows with its pair count.
    is_quadratic: bool

    @property
    def is_split(self) -> bool:
        """Whether any key was split into fragments by salting."""
        return "left_group" in self.keys

    def partitioned(self, rows: DataFrame) -> DataFrame:
        """Repartition by the join keys.

        The partition count is based on estimated work, which can be high even for small inputs.
        """
        return rows.repartition(self.tasks, *self.keys)

    def swapped(self) -> BalancedJoin:
        """Return the join with its sides swapped. Output pairs are contiguous per left row."""
        return self._replace(left=self.right, right=self.left)

    def pairs(self) -> DataFrame:
        """Return the inner join. Both sides grow with the data, so neither is ever broadcast."""
        return (
            self.partitioned(self.left)
            .hint("merge")
            .join(self.partitioned(self.right), self.keys)
        )


class JoinEstimate(NamedTuple):
    """Estimated rows, pairs and work of a join, in ``total`` and per potentially skewed key."""

    total: Row
    large_keys: DataFrame
    # The collected rows of ``large_keys``, or None if there were too many to collect.
    listed_keys: list[Row] | None

    @property
    def pairs_per_row(self) -> float:
        """The number of pairs compared per shuffled row."""
        return self.total.pairs / self.total.rows


def plan_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pair_cost: float = 1,
    estimate: JoinEstimate | None = None,
) -> BalancedJoin:
    """Estimate the cost of the join on ``keys`` from a sample, and salt the hot keys.

    If there are hot keys, both sides get the extra join keys ``left_group`` and ``right_group``.
    Planning reads both inputs unless ``estimate`` is given, so materialize expensive inputs first.
    ``pair_cost`` is the cost of processing one pair, relative to a single distance check.
    """
    spark = left.sparkSession
    if estimate is None:
        sample = sample_join_sides(
            left, right, [key_hash(keys), F.lit(0).alias("variant")]
        )
        (estimate,) = estimate_joins(sample, [0], pair_cost)
    total, large_keys, collected_keys = estimate
    num_partitions = shuffle_partitions(spark)
    target_work = max(
        MIN_FRAGMENT_PAIRS, total.work / (num_partitions * _FRAGMENTS_PER_PARTITION)
    )

    salt_plan = None
    if collected_keys is None:
        salt_plan = materialize(_plan_salt_groups(large_keys, target_work))
    elif any(
        key.work > target_work or key.rows > MAX_GROUP_ROWS for key in collected_keys
    ):
        salt_plan = F.broadcast(
            _plan_salt_groups(
                create_local_dataframe(spark, collected_keys, large_keys.schema),
                target_work,
            )
        )
    if salt_plan is not None:
        left = _salt_and_replicate(left, keys, salt_plan, own="left", other="right")
        right = _salt_and_replicate(right, keys, salt_plan, own="right", other="left")
        keys = [*keys, "left_group", "right_group"]

    min_tasks = min(num_partitions, spark.sparkContext.defaultParallelism)
    target_tasks = min(
        math.ceil(total.work / _PAIRS_PER_TASK), num_partitions * _TASKS_PER_PARTITION
    )
    is_quadratic = total.shorter_side > MAX_DEALT_ROWS
    return BalancedJoin(
        left,
        right,
        list(keys),
        estimate.pairs_per_row,
        max(min_tasks, target_tasks),
        is_quadratic,
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash column that identifies a join key in the estimate."""
    return F.xxhash64(*keys).alias("key_hash")


def sample_join_sides(
    left: DataFrame, right: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Sample ``columns`` from both sides, with the sampling weight in ``n_left`` or ``n_right``."""

    def sample_side(rows: DataFrame, weight_col: str, seed: int) -> DataFrame:
        sampled = rows.sample(_PLANNING_SAMPLE_FRACTION, seed)
        return sampled.select(
            *columns, F.lit(1 / _PLANNING_SAMPLE_FRACTION).alias(weight_col)
        )

    return sample_side(left, "n_left", seed=1).unionByName(
        sample_side(right, "n_right", seed=2), allowMissingColumns=True
    )


def sample_by_weight(left: DataFrame) -> DataFrame:
    """Sample both sides in one scan, where each left row aggregates ``weight`` right rows.

    This is the single-scan counterpart of :func:`sample_join_sides`. The sampling probability grows
    with the weight, so heavily weighted rows are never missed.
    """
    probability = F.least(F.col("weight") * _PLANNING_SAMPLE_FRACTION, F.lit(1.0))
    sampled = left.filter(F.rand(seed=1) < probability)
    return sampled.withColumns(
        {"n_left": 1 / probability, "n_right": F.col("weight") / probability}
    )


def estimate_joins(
    sample: DataFrame, variants: Sequence[int], pair_cost: float = 1
) -> list[JoinEstimate]:
    """Estimate the cost of several variants of a join in one pass.

    ``sample`` holds the sampled rows of both sides with their :func:`key_hash` per ``variant``.
    """
    key_stats = _estimate(sample, pair_cost)
    is_total = F.col("key_hash").isNull()
    max_rows = MAX_LISTED_KEYS + len(variants)
    collected = key_stats.orderBy(is_total.desc()).take(max_rows + 1)

    def build_estimate(variant: int) -> JoinEstimate:
        variant_rows = [row for row in collected if row.variant == variant]
        total, *collected_keys = variant_rows or [
            Row(work=0, pairs=0, rows=1, shorter_side=0)
        ]
        large_keys = key_stats.filter(~is_total & (F.col("variant") == variant))
        return JoinEstimate(
            total, large_keys, collected_keys if len(collected) <= max_rows else None
        )

    return [build_estimate(variant) for variant in variants]


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], pair_cost: float = 1
) -> DataFrame:
    """Inner join on ``keys``, spreading hot keys across multiple tasks."""
    return plan_join(left, right, keys, pair_cost).pairs()


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows with an aggregate that has one row per key.

    A direct join would reuse the aggregate's partitioning, leaving each hot key in a single task.
    Once materialized, the aggregate is broadcast if its actual size allows; otherwise AQE can split
    the skewed partition.
    """
    return rows.join(materialize(summary), list(keys), how)


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with a narrow lookup table: broadcast it if small, else use a balanced join."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys))
    return balanced_join(rows, lookup, keys)


def _estimate(sample: DataFrame, pair_cost: float) -> DataFrame:
    """Estimate rows, pairs and work per potentially skewed key, with totals under a null key."""

    def sum_columns(*names: str) -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(1.0)).alias(name) for name in names]

    n_left = F.col("n_left")
    n_right = F.col("n_right")
    is_total = F.col("key_hash").isNull()
    return (
        sample.groupBy("variant", "key_hash")
        .agg(*sum_columns("n_left", "n_right"))
        .withColumn("pairs", n_left * n_right * pair_cost)
        .groupingSets([["variant", "key_hash"], ["variant"]], "variant", "key_hash")
        .agg(
            *sum_columns("n_left", "n_right", "pairs"),
            F.max(F.least(n_left, n_right)).alias("shorter_side"),
        )
        .withColumn("rows", n_left + n_right)
        .withColumn("work", F.col("pairs") + F.col("rows") * _PAIRS_PER_ROW)
        .filter(
            is_total
            | (F.col("work") > MIN_FRAGMENT_PAIRS)
            | (F.col("rows") > MAX_GROUP_ROWS)
        )
    )


def _plan_salt_groups(large_keys: DataFrame, target_work: float) -> DataFrame:
    """Compute each key's left and right salt group counts, bounding work and rows per fragment."""
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    num_fragments = F.ceil(F.col("work") / target_work)
    # Equal group sizes on both sides minimize row replication.
    ideal_right_groups = F.least(
        F.round(F.sqrt(num_fragments * n_right / n_left)), num_fragments
    )
    right_groups = F.greatest(
        ideal_right_groups, F.ceil(n_right / MAX_GROUP_ROWS)
    ).cast("int")
    left_groups = F.ceil(
        F.greatest(num_fragments / right_groups, n_left / MAX_GROUP_ROWS)
    ).cast("int")
    return large_keys.select(
        "key_hash", left_groups.alias("left_groups"), right_groups.alias("right_groups")
    )


def _salt_and_replicate(
    rows: DataFrame, keys: Sequence[str], salt_plan: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt group on its own side and replicate it per group of the other side."""
    num_groups = {
        side: F.coalesce(F.col(f"{side}_groups"), F.lit(1)) for side in (own, other)
    }
    # Exclude arrays from the hash: a collected array's order can change when a task is retried.
    hash_columns = [
        field.name for field in rows.schema if not isinstance(field.dataType, ArrayType)
    ]
    return (
        rows.join(salt_plan, F.xxhash64(*keys) == F.col("key_hash"), "left")
        .withColumn(
            f"{own}_group",
            F.pmod(F.xxhash64(*hash_columns), num_groups[own]).cast("int"),
        )
        .withColumn(
            f"{other}_group", F.explode(F.sequence(F.lit(0), num_groups[other] - 1))
        )
        .select(*rows.columns, "left_group", "right_group")
    )
