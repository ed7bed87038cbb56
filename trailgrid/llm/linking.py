"""Clustering of candidate buckets into connected components, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.llm.documents import no_broadcast
from trailgrid.llm.staging import staged, staged_step

# Up to this many unresolved pairs per member, enumerating them is cheaper than another pivot round.
PAIRS_PER_MEMBER = 16
# A bucket's unresolved pairs are partitioned into tiles of about this many members per side.
TILE_MEMBERS = 2000
# Up to this many edges, launching a task per shuffle partition costs more than the work itself.
FEW_LINKS = 50_000

PairPredicate = Callable[[Column, Column], Column]


class SketchFilter(NamedTuple):
    """A compact content ``sketch`` and a predicate on sketch pairs with no false negatives."""

    sketch: Callable[[Column], Column]
    passes: PairPredicate


@staged_step
def connected_groups(links: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list, as ``node, root``.

    The root is the smallest node in its component and has no row of its own. Each iteration
    contracts nearby nodes and keeps only the edges between the contracted nodes. A path of n edges
    takes about log n iterations, and a fully contracted component adds no cost to later ones. Once
    few edges remain, iterations run in a single partition.
    """
    edges = _deduplicate_links(links)
    label_history = []
    while n_edges := edges.count():
        edges = _single_partition_if_small(edges, n_edges)
        labels = _propagate_labels(edges, n_edges)
        label_history.append((labels, n_edges))
        contracted_edges = _apply_labels(_apply_labels(edges, "a", labels), "b", labels)
        edges = _deduplicate_links(
            _single_partition_if_small(contracted_edges, n_edges)
        )
    if not label_history:
        return edges.toDF("node", "root")
    labels, n_edges = label_history.pop()
    for earlier_labels, n_edges in reversed(label_history):
        labels = _single_partition_if_small(
            _apply_labels(earlier_labels, "label", labels), n_edges
        )
    labels = (
        _single_partition_if_small(staged(labels), n_edges) if label_history else labels
    )
    roots = _single_partition_if_small(
        staged(labels.groupBy("label").agg(F.min("node").alias("root"))), n_edges
    )
    return (
        labels.join(roots, "label")
        .filter(F.col("node") != F.col("root"))
        .select("node", "root")
    )


def _single_partition_if_small(rows: DataFrame, n_edges: int) -> DataFrame:
    """Coalesce to one partition if the graph is small, so that grouping needs no shuffle."""
    return rows.coalesce(1) if n_edges <= FEW_LINKS else rows


def _deduplicate_links(links: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``a, b``, excluding self-loops."""
    edges = links.select(
        F.least(*links.columns).alias("a"), F.greatest(*links.columns).alias("b")
    )
    return staged(edges.filter(F.col("a") != F.col("b")).distinct())


def _propagate_labels(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return ``node, label`` after two hops, each to the minimum of a node and its neighbours.

    Nodes are compared by hash, so that a path contracts quickly regardless of its node ids.
    """
    neighbours = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    min_neighbour = F.min_by("other", F.xxhash64("other"))
    label = F.when(
        F.xxhash64(min_neighbour) < F.xxhash64("node"), min_neighbour
    ).otherwise(F.col("node"))
    one_hop_labels = _single_partition_if_small(
        staged(neighbours.groupBy("node").agg(label.alias("label"))), n_edges
    )
    return _single_partition_if_small(
        staged(_apply_labels(one_hop_labels, "label", one_hop_labels)), n_edges
    )


def _apply_labels(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_name")
    )
    joined = rows.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(
        *rows.columns
    )


def with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return rows.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop rows whose ``bucket`` has only one member, and add the bucket size as ``n_members``."""
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n_members"))
    # Materialise the aggregate so that Spark can split skewed buckets in the join.
    return members.join(
        no_broadcast(staged(bucket_sizes.filter(F.col("n_members") > 1))), "bucket"
    )


@staged_step
def groups_within_buckets(
    members: DataFrame,
    contents: DataFrame,
    may_match: PairPredicate,
    matches: PairPredicate,
    screen: SketchFilter | None = None,
) -> DataFrame:
    """Return the :func:`connected_groups` of nodes that share a bucket and satisfy both predicates.

    ``members`` has columns ``bucket, node, weight, summary`` and ``contents`` has
    ``node, content``. ``may_match`` is a cheap prefilter on two summaries, and ``matches`` is the
    expensive comparison of two contents.

    The result equals that of an all-pairs comparison, but already connected pairs are skipped. Each
    bucket's highest-weight member (the pivot) is compared with the others first, which resolves a
    cluster of near duplicates in linear time. Only members left outside the bucket's largest
    component are then compared with all others. If ``screen`` is given, sketches are joined to the
    members first, and pairs that fail the sketch filter are discarded as they are generated.
    """

    def prefilter_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            (F.col("a.root") != F.col("b.root")) & may_match(*_pair_fields("summary"))
        )

    def generate_candidate_pairs(remaining: DataFrame) -> DataFrame:
        if screen is None:
            return prefilter_pairs(_open_pairs(remaining))
        sketch = screen.sketch(F.col("content")).alias("sketch")
        sketches = staged(
            contents.join(no_broadcast(remaining), "node", "semi").select(
                "node", sketch
            )
        )
        pairs = _open_pairs(remaining.join(no_broadcast(sketches), "node"), "sketch")
        return prefilter_pairs(pairs).filter(screen.passes(*_pair_fields("sketch")))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(
            F.least(*_pair_fields("node")), F.greatest(*_pair_fields("node"))
        )
        return (
            pairs.toDF("root", "node")
            .distinct()
            .join(
                contents.select(
                    F.col("node").alias("root"), F.struct("content").alias("a")
                ),
                "root",
            )
            .join(contents.select("node", F.struct("content").alias("b")), "node")
            .filter(matches(*_pair_fields("content")))
            .select("node", "root")
        )

    def merge_components(pairs: DataFrame) -> DataFrame:
        links = verify_pairs(pairs)
        if merges:
            roots = staged(
                unresolved.select("node", F.col("root").alias("label")).distinct()
            )
            links = _apply_labels(_apply_labels(links, "node", roots), "root", roots)
        return connected_groups(links)

    # Each merge links only the roots left by earlier merges, so resolved components add no cost.
    merges: list[DataFrame] = []
    unresolved = members.withColumns({"root": F.col("node"), "outside": F.lit(True)})
    n_pairs = math.inf
    while True:
        pivot = F.max_by(_member_struct(), F.struct("weight", -F.col("node"))).alias(
            "a"
        )
        pivots = staged(unresolved.filter("outside").groupBy("bucket").agg(pivot))
        with_pivot = unresolved.join(pivots, "bucket").filter(
            F.col("node") != F.col("a.node")
        )
        merges.append(
            merge_components(
                prefilter_pairs(with_pivot.select("a", _member_struct().alias("b")))
            )
        )
        non_pivots = with_pivot.select("bucket", "node", "root", "weight", "summary")
        unresolved = _filter_unresolved_buckets(non_pivots, merges[-1])
        prev_n_pairs = n_pairs
        n_members, n_pairs = unresolved.agg(F.count("*"), F.sum("n_outside")).first()
        if not n_members:
            break
        if n_pairs <= PAIRS_PER_MEMBER * n_members or n_pairs > 0.9 * prev_n_pairs:
            merges.append(merge_components(generate_candidate_pairs(unresolved)))
            break
    return reduce(
        lambda later, earlier: staged(_update_roots(earlier, later).union(later)),
        reversed(merges),
    )


def _update_roots(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``root`` that was merged into another component with that component's root."""
    return _apply_labels(rows, "root", merges.withColumnRenamed("root", "label"))


def _member_struct(*extra_cols: str) -> Column:
    return F.struct("node", "root", "summary", "outside", *extra_cols)


def _pair_fields(field: str) -> tuple[Column, Column]:
    return F.col("a")[field], F.col("b")[field]


@staged_step
def _filter_unresolved_buckets(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple components.

    ``outside`` flags the members that are not in their bucket's largest component.
    """
    updated_members = _update_roots(members, merges)
    bucket_stats = (
        updated_members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", "count").alias("largest"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
    )
    unresolved = updated_members.join(
        staged(bucket_stats.filter(F.col("n_outside") > 0)), "bucket"
    )
    return unresolved.withColumn("outside", F.col("root") != F.col("largest"))


def _open_pairs(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Pair each ``outside`` member ``a`` with every other member ``b`` of its bucket, once."""

    def assign_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / TILE_MEMBERS))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / TILE_MEMBERS) - 1)
        )

    member = _member_struct(*extra_cols)
    outside_members = members.filter("outside").select(
        "bucket",
        assign_tile("n_outside").alias("i"),
        explode_tiles("n_members").alias("j"),
        member.alias("a"),
    )
    all_members = members.select(
        "bucket",
        explode_tiles("n_outside").alias("i"),
        assign_tile("n_members").alias("j"),
        member.alias("b"),
    )
    is_canonical_pair = ~F.col("b.outside") | (F.col("a.node") < F.col("b.node"))
    return outside_members.join(all_members, ["bucket", "i", "j"]).filter(
        is_canonical_pair
    )
