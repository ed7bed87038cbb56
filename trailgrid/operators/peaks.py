"""Local maxima of a score over positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgrid.operators.grid import GRID_KEY, assign_clique_cell, join_within_radius
from trailgrid.sources.scratch import materialize


def find_local_maxima(
    positions: DataFrame, score_col: str, separation: float
) -> DataFrame:
    """Return ``x, y, <score_col>`` for distinct positions that rank highest within ``separation``.

    Ties are broken by smaller x, then smaller y. Only the top-ranked position in each small cell
    can be a local maximum, so each position is compared with at most a few dozen others.
    """
    rank = F.struct((-F.col(score_col)).alias("minus_score"), "x", "y").alias("rank")
    candidates = materialize(positions.select("x", "y", rank))
    cell_maxima = (
        assign_clique_cell(candidates, separation)
        .groupBy(GRID_KEY)
        .agg(F.min("rank").alias("leader"))
        .select("leader.x", "leader.y", "leader")
    )
    return (
        join_within_radius(cell_maxima, candidates, separation)
        .groupBy(
            "leader.x", "leader.y", (-F.col("leader.minus_score")).alias(score_col)
        )
        .agg(F.bool_or(F.col("rank") < F.col("leader")).alias("beaten"))
        .filter(~F.col("beaten"))
        .drop("beaten")
    )
