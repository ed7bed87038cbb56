"""PageRank and shortest travel times on the graph of transitions between grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.city import CITY_CENTRE
from trailgrid.functions.clock import seconds_between
from trailgrid.functions.geometry import (
    Point,
    cell,
    cell_id,
    encode_cell_key,
    decode_cell_key,
    in_circle,
    point,
)
from trailgrid.model import FIX_COLUMNS, Circle
from trailgrid.operators.cleaning import filter_timestamped_fixes
from trailgrid.operators.pagerank import pagerank
from trailgrid.operators.paths import compute_earliest_arrivals
from trailgrid.operators.sequence import fixes_in_sequence, in_sequence
from trailgrid.sources.tables import read_table

# Side length, in cells, of the square block each task searches. A cell has at most eight edges.
BLOCK_CELLS = 256


def rank_cells(
    fixes: DataFrame, cell_size: float = 500.0, iterations: int = 20
) -> DataFrame:
    """Compute each cell's PageRank ``score``; consecutive fixes in different cells form an edge."""
    edges = (
        fixes_in_sequence(fixes)
        .select(
            _node_id(cell_size).alias("src"),
            _node_id(cell_size, "following.").alias("dst"),
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(edges, iterations).select(*decode_cell_key(F.col("node")), "score")


def cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 500 m cells by their PageRank in the transition graph."""
    return rank_cells(read_table(spark, data_dir, "fixes"))


def compute_crossing_times(fixes: DataFrame, cell_size: float) -> DataFrame:
    """Return ``src, dst, duration``: the lower median of seconds between entering adjacent cells.

    The exact median is computed from a histogram, which stays small even for high-traffic edges.
    """
    cell_entries = (
        fixes_in_sequence(fixes)
        .filter(~_node_id(cell_size).eqNullSafe(_node_id(cell_size, "previous.")))
        .select(*FIX_COLUMNS)
    )
    src_cell = Point(*cell(cell_size))
    dst_cell = Point(*cell(cell_size, point("following.")))
    histogram = (
        in_sequence(cell_entries, fixes)
        .filter(
            (F.abs(dst_cell.x - src_cell.x) <= 1)
            & (F.abs(dst_cell.y - src_cell.y) <= 1)
        )
        .groupBy(
            encode_cell_key(src_cell).alias("src"),
            encode_cell_key(dst_cell).alias("dst"),
            seconds_between("ts", "following.ts").alias("duration"),
        )
        .count()
    )
    edge_window = Window.partitionBy("src", "dst")
    running_count = F.sum("count").over(edge_window.orderBy("duration"))
    return (
        histogram.withColumn(
            "reaches_half", running_count * 2 >= F.sum("count").over(edge_window)
        )
        .filter("reaches_half")
        .groupBy("src", "dst")
        .agg(F.min("duration").alias("duration"))
    )


def compute_travel_times(
    fixes: DataFrame, origin: Circle = CITY_CENTRE, cell_size: float = 500.0
) -> DataFrame:
    """Compute the minimum ``travel_seconds`` to every cell reachable from a fix in ``origin``."""
    block = Point(
        *(F.floor(index / BLOCK_CELLS) for index in decode_cell_key(F.col("src")))
    )
    edges = compute_crossing_times(fixes, cell_size).withColumns(
        {"block": encode_cell_key(block), "departure": F.lit(None).cast("long")}
    )
    sources = (
        filter_timestamped_fixes(fixes)
        .filter(in_circle(origin))
        .select(
            _node_id(cell_size).alias("node"), F.lit(0).cast("long").alias("arrival")
        )
        .distinct()
    )
    arrivals = compute_earliest_arrivals(edges, sources)
    return arrivals.select(
        *decode_cell_key(F.col("node")), F.col("arrival").alias("travel_seconds")
    )


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time from the city centre to every reachable cell."""
    return compute_travel_times(read_table(spark, data_dir, "fixes"))


def _node_id(cell_size: float, prefix: str = "") -> Column:
    return cell_id(cell_size, point(prefix))
