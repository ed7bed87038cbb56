"""PageRank on a weighted, directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailgrid.sources.scratch import IterationCheckpoint, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, score`` for every node in ``edges`` (``src, dst, weight``). Scores sum to 1.

    Each node distributes its score in proportion to its outgoing edge weights. Dangling nodes
    distribute their score uniformly across all nodes.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    normalized_edges = edges.join(out_weights, "src").select(
        "src", "dst", (F.col("weight") / F.col("total")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = out_weights.select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("share")
    )
    links = materialize(
        normalized_edges.unionByName(self_loops).withColumnRenamed("src", "node")
    )

    nodes = links.select(F.col("dst").alias("node")).distinct()
    state = IterationCheckpoint(nodes.withColumn("received", F.lit(0.0)))
    n_nodes = max(state.rows.count(), 1)

    # Teleport and dangling-node mass is distributed uniformly, so a single scalar represents it.
    score = F.lit(1 / n_nodes)
    for _ in range(iterations):
        observation = Observation()
        state.replace(
            links.join(state.rows, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.sum(score * F.col("share")) * damping).alias("received"))
            .observe(observation, F.sum("received").alias("total"))
        )
        score = F.col("received") + (1 - (observation.get["total"] or 0.0)) / n_nodes
    return state.rows.select("node", score.alias("score"))
