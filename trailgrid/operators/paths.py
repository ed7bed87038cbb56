"""Multi-source earliest-arrival search over paths of any length.

Edges are partitioned into blocks of bounded size. Each iteration runs Dijkstra's algorithm within
every block that has an updated arrival time, so the iteration count depends on the number of blocks
along a path rather than the number of edges.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailgrid.operators.groups import flag_group_starts
from trailgrid.session import shuffle_partitions
from trailgrid.sources.scratch import IterationCheckpoint, materialize
from trailgrid.sources.tables import filter_by_ids

_EDGE_COLUMNS = ("src", "dst", "departure", "duration")
_UNREACHABLE = np.iinfo(np.int64).max


def compute_earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, arrival`` for every node reachable from ``sources`` (``node, arrival``).

    ``edges`` has the bigint columns ``block, src, dst, departure, duration``. An edge with a
    ``departure`` can be traversed only if ``src`` is reached by that time; a null ``departure``
    means it is always available. Durations must be non-negative.
    """
    edges = materialize(edges.select("block", *_EDGE_COLUMNS))
    n_partitions = shuffle_partitions(edges.sparkSession)
    block_nodes = materialize(
        edges.select("block", F.col("src").alias("node")).distinct()
    )
    # `found_in` is the block that last improved the arrival, so it has already propagated it.
    initial_columns = {"is_new": F.lit(True), "found_in": F.lit(None).cast("long")}
    state = IterationCheckpoint(
        sources.select("node", "arrival").withColumns(initial_columns)
    )

    while True:
        seeds = materialize(
            state.rows.filter("is_new")
            .join(block_nodes, "node")
            .filter(~F.col("found_in").eqNullSafe(F.col("block")))
            .select("block", "node", "arrival")
        )
        if seeds.isEmpty():
            return state.rows.select("node", "arrival")
        dst_arrivals = state.rows.select(F.col("node").alias("dst"), "arrival")
        cannot_improve = F.col("departure") + F.col("duration") >= F.col("arrival")
        candidate_arrivals = (
            filter_by_ids(edges, seeds, "block")
            .join(dst_arrivals, "dst", "left")
            .filter(~cannot_improve.eqNullSafe(True))
            .repartition(n_partitions, "block")
            .groupBy("block")
            .cogroup(seeds.repartition(n_partitions, "block").groupBy("block"))
            .applyInArrow(
                _run_block_dijkstra, "node bigint, arrival bigint, found_in bigint"
            )
        )
        state.replace(
            state.rows.withColumn("is_new", F.lit(False))
            .unionByName(candidate_arrivals.withColumn("is_new", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("arrival", "is_new", "found_in")).alias("best"))
            .select("node", "best.*")
        )


def _run_block_dijkstra(key: tuple, edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from the seeds within one block.

    Among parallel edges, only the usable edge with the earliest arrival is queued.
    """
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    is_pair_start = (
        flag_group_starts(edges, ["src", "dst"])
        if len(edges)
        else np.empty(0, dtype=bool)
    )
    is_scheduled = edges["departure"].is_valid().to_numpy()
    src, dst, departure, duration = (
        edges[name].fill_null(0).to_numpy() for name in _EDGE_COLUMNS
    )

    arrivals = dict(zip(seeds["node"].to_pylist(), seeds["arrival"].to_pylist()))
    queue = sorted((time, node) for node, time in arrivals.items())
    while queue:
        time, node = heapq.heappop(queue)
        if time > arrivals[node]:
            continue
        out_edges = slice(src.searchsorted(node), src.searchsorted(node, "right"))
        start_times = np.where(is_scheduled[out_edges], departure[out_edges], time)
        end_times = np.where(
            start_times >= time, start_times + duration[out_edges], _UNREACHABLE
        )
        pair_starts = np.flatnonzero(is_pair_start[out_edges])
        candidates = zip(
            np.minimum.reduceat(end_times, pair_starts).tolist(),
            dst[out_edges][pair_starts].tolist(),
        )
        for arrival, neighbour in candidates:
            if arrival < arrivals.get(neighbour, _UNREACHABLE):
                arrivals[neighbour] = arrival
                heapq.heappush(queue, (arrival, neighbour))
    return pa.table(
        {
            "node": list(arrivals),
            "arrival": list(arrivals.values()),
            "found_in": pa.repeat(key[0], len(arrivals)),
        }
    )
