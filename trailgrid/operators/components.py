"""Connected components for graphs and for clustering points by proximity."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgrid.operators.grid import GRID_KEY, assign_clique_cell
from trailgrid.operators.neighbourhood import sum_weights_within_radius
from trailgrid.sources.scratch import IterationCheckpoint, materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected bigint edges ``src, dst``, ignoring self-loops.

    Each component is labelled with its smallest node id. In each iteration, every task contracts a
    bounded partition of the edges, and the graph is relabelled with the contracted nodes. Long
    chains therefore converge in a few iterations rather than one per edge.
    """
    graph = IterationCheckpoint(_deduplicate_edges(edges))
    label_history = []
    while True:
        n_partitions = max(1, math.ceil(graph.rows.count() / EDGES_PER_TASK))
        labels = materialize(
            graph.rows.repartitionByRange(n_partitions, "src", "dst")
            .mapInArrow(_contract_edges, "node bigint, component bigint")
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        if n_partitions == 1:
            break
        label_history.append(labels)
        graph.replace(
            _deduplicate_edges(
                relabel_with_components(
                    relabel_with_components(graph.rows, "src", labels), "dst", labels
                )
            )
        )

    for previous_labels in reversed(label_history):
        labels = relabel_with_components(previous_labels, "component", labels)
    return labels


def relabel_with_components(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace node ids in ``column`` with their component labels, leaving unmatched ids unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def group_by_proximity(
    points: DataFrame, radius: float, on: Sequence[str] = ()
) -> DataFrame:
    """Cluster points that match on the ``on`` columns and are linked by hops of at most ``radius``.

    Points must have valid coordinates. The result has one row per distinct ``x, y`` and ``on``,
    with an arbitrary bigint ``group``. Graph nodes are grid cells small enough that all their points
    are within ``radius`` of each other, so a dense cell collapses to a single node.
    """
    cell_keys = [GRID_KEY, *on]
    positions = materialize(
        assign_clique_cell(points.select("x", "y", *on).distinct(), radius)
    )
    cells = positions.select(*cell_keys).distinct()
    cells = materialize(cells.withColumn("group", F.monotonically_increasing_id()))
    cell_members = materialize(positions.join(cells, cell_keys).drop(GRID_KEY))

    edges = sum_weights_within_radius(
        cell_members.withColumnRenamed("group", "src"),
        cell_members.withColumnRenamed("group", "dst").withColumn("weight", F.lit(1)),
        radius,
        on=on,
        by=["dst"],
    )
    return relabel_with_components(cell_members, "group", connected_components(edges))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.filter(F.col("src") != F.col("dst")).distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node id reachable through this partition's edges."""
    edge_arrays = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    labels = compute_component_labels(endpoints.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def compute_component_labels(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each 0-indexed node, given a 2 x n ``edges`` array."""
    parent = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent
