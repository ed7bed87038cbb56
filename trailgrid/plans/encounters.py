"""Co-location analysis: daily encounters, contact tracing and convoy detection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trailgrid.city import NEAR_RADIUS
from trailgrid.functions.clock import calendar_date, from_epoch_seconds, period_index
from trailgrid.functions.geometry import point, rect_from_point
from trailgrid.model import FIX_ORDER
from trailgrid.operators.cleaning import (
    TRACK_POINTS_SQL,
    filter_timestamped_fixes,
    get_track_points,
)
from trailgrid.operators.components import group_by_proximity
from trailgrid.operators.grid import (
    GRID_KEY,
    WIDE_CELL_RADII,
    explode_to_grid_cells,
    assign_grid_cell,
)
from trailgrid.operators.meetings import (
    MAX_MEETING_SECONDS,
    MEETINGS_SQL,
    find_meetings,
    aggregate_observations,
)
from trailgrid.operators.paths import compute_earliest_arrivals
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

CONTACTS_PER_BLOCK = 250_000

_BLOCK_MINUTES = 16


def aggregate_daily_encounters(
    fixes: DataFrame,
    radius: float = NEAR_RADIUS,
    max_seconds: int = MAX_MEETING_SECONDS,
) -> DataFrame:
    """Return the meeting count, time range and minimum distance per object pair and date."""
    return (
        find_meetings(
            aggregate_observations(get_track_points(fixes)), radius, max_seconds
        )
        .withColumn("ts", from_epoch_seconds(F.col("second")))
        .groupBy("oid_a", "oid_b", calendar_date().alias("meet_date"))
        .agg(
            F.sum("weight").alias("n_meetings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("distance").alias("min_distance"),
        )
    )


def object_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the object pairs that were within 100 m and one minute of each other, per day."""
    return aggregate_daily_encounters(read_table(spark, data_dir, "fixes"))


OBJECT_ENCOUNTERS_SQL = f"""
SELECT oid_a, oid_b, ts::DATE AS meet_date, count(*) AS n_meetings, min(ts) AS first_ts,
       max(ts) AS last_ts, sqrt(min(squared)) AS min_distance
FROM ({MEETINGS_SQL}) GROUP BY ALL
"""


def trace_contacts(
    fixes: DataFrame,
    source: int | None = None,
    radius: float = NEAR_RADIUS,
    max_seconds: int = MAX_MEETING_SECONDS,
) -> DataFrame:
    """Return the earliest time each object is reachable from ``source`` via time-ordered meetings.

    The source, by default the object with the most fixes, is reached at its first fix. Contacts are
    range-partitioned by time into blocks, which a contact chain can only traverse in order.
    """
    observations = aggregate_observations(get_track_points(fixes))
    source_node = (
        (
            observations
            if source is None
            else observations.filter(F.col("oid") == source)
        )
        .groupBy(F.col("oid").alias("node"))
        .agg(F.min("second").alias("arrival"), F.sum("weight").alias("n_fixes"))
        .orderBy(F.desc("n_fixes"), "node")
        .limit(1)
    )
    contacts = find_meetings(observations, radius, max_seconds).select(
        "oid_a", "oid_b", "second"
    )
    contacts = materialize(contacts.distinct())
    n_blocks = max(1, math.ceil(contacts.count() / CONTACTS_PER_BLOCK))
    bidirectional_edges = F.array(
        F.struct(F.col("oid_a").alias("src"), F.col("oid_b").alias("dst")),
        F.struct(F.col("oid_b").alias("src"), F.col("oid_a").alias("dst")),
    )
    edges = contacts.repartitionByRange(n_blocks, "second", "oid_a", "oid_b").select(
        F.spark_partition_id().cast("long").alias("block"),
        F.inline(bidirectional_edges),
        F.col("second").alias("departure"),
        F.lit(0).cast("long").alias("duration"),
    )
    return compute_earliest_arrivals(edges, source_node).select(
        F.col("node").alias("oid"),
        from_epoch_seconds(F.col("arrival")).alias("reached_ts"),
    )


def contact_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace contact chains starting from the object with the most fixes."""
    return trace_contacts(read_table(spark, data_dir, "fixes"))


CONTACT_CHAINS_SQL = f"""
WITH RECURSIVE m AS MATERIALIZED ({MEETINGS_SQL}),
contacts AS (SELECT oid_a AS src, oid_b AS dst, ts FROM m UNION SELECT oid_b, oid_a, ts FROM m),
reached(oid, since) AS (
    (SELECT oid, min(ts) FROM ({TRACK_POINTS_SQL}) GROUP BY oid ORDER BY count(*) DESC, oid LIMIT 1)
    UNION SELECT dst, ts FROM reached JOIN contacts ON src = oid AND ts >= since)
SELECT oid, min(since) AS reached_ts FROM reached GROUP BY ALL
"""


def find_convoys(
    fixes: DataFrame,
    radius: float = NEAR_RADIUS,
    min_objects: int = 3,
    min_minutes: int = 10,
) -> DataFrame:
    """Find maximal object sets that share a cluster for at least ``min_minutes`` minutes in a row.

    A convoy can only start in a newly formed cluster and end in one that is about to split. Each
    object emits such spans as candidates, with a 64-bit hash of its clusters during the span.
    Grouping by span and hash yields the members, which avoids pairwise comparisons.
    """
    member_oids = F.sort_array(F.collect_list("oid")).cast("array<string>")
    return (
        find_candidate_spans(fixes, radius, min_objects, min_minutes)
        .groupBy(*_span_group_keys())
        .agg(
            F.array_join(member_oids, ",").alias("member_oids"),
            F.count("*").alias("n_objects"),
            (
                _has_mixed_groups("group_before") & _has_mixed_groups("group_after")
            ).alias("is_maximal"),
        )
        .filter(F.col("is_maximal") & (F.col("n_objects") >= min_objects))
        .select(
            "member_oids",
            from_epoch_seconds(F.col("first") * 60).alias("first_minute"),
            from_epoch_seconds(F.col("last") * 60).alias("last_minute"),
            "n_objects",
        )
    )


def find_candidate_spans(
    fixes: DataFrame, radius: float, min_objects: int, min_minutes: int
) -> DataFrame:
    """Return each object's candidate convoy spans, from the ``first`` to the ``last`` minute.

    Each start is extended by exponential search, but only while enough objects stay together that
    were not all in one cluster before. The cost per start is therefore roughly proportional to the
    duration of its convoy.
    """
    history = materialize(
        _build_cluster_history(fixes, radius, min_objects, min_minutes)
    )
    transitions = history.groupBy("group").agg(
        _has_mixed_groups("group_before").alias("forms"),
        _has_mixed_groups("group_after").alias("parts"),
    )
    span_starts = history.join(transitions.filter("forms"), "group", "semi").select(
        "oid",
        F.col("minute").alias("first"),
        "run_end",
        "group_before",
        "signature_before",
    )
    end_states = history.select(
        "oid", F.col("minute").alias("last"), "group", "group_after", "signature"
    )
    first, last = F.col("first"), F.col("last")

    def probe_spans(candidates: DataFrame, lengths: Column) -> DataFrame:
        span_window = Window.partitionBy(*_span_group_keys())
        is_new_group = _has_mixed_groups("group_before", span_window)
        return (
            candidates.select(*span_starts.columns, F.explode(lengths).alias("length"))
            .withColumn("last", first + F.col("length") - 1)
            .filter(last <= F.col("run_end"))
            .join(end_states, ["oid", "last"])
            .withColumn(
                "holds", is_new_group & (F.count("*").over(span_window) >= min_objects)
            )
            .filter("holds")
        )

    exponents = F.sequence(
        F.lit(0), F.ceil(F.log2((F.col("run_end") - first + 1) / min_minutes))
    )
    probe_lengths = F.transform(exponents, lambda n: (min_minutes * 2**n).cast("long"))
    horizon = F.least(first + 2 * F.max("length") - 2, F.col("run_end"))
    blocks = F.sequence(
        *(F.floor(F.col(bound) / _BLOCK_MINUTES) for bound in ("first", "horizon"))
    )
    span_ends = end_states.join(transitions.filter("parts"), "group", "semi")
    return (
        probe_spans(
            probe_spans(span_starts, F.array(F.lit(min_minutes))), probe_lengths
        )
        .groupBy(*span_starts.columns)
        .agg(horizon.alias("horizon"))
        .withColumn("block", F.explode(blocks))
        .join(
            span_ends.withColumn("block", F.floor(last / _BLOCK_MINUTES)),
            ["oid", "block"],
        )
        .filter(last.between(first + min_minutes - 1, F.col("horizon")))
    )


def _span_group_keys() -> list[Column | str]:
    """Return grouping keys that match for objects sharing every cluster of a span."""
    return [
        "first",
        "last",
        "group",
        F.col("signature").bitwiseXOR(F.col("signature_before")),
    ]


def _build_cluster_history(
    fixes: DataFrame, radius: float, min_objects: int, min_minutes: int
) -> DataFrame:
    """Return each object's cluster (``group``) per minute.

    Keeps only runs of at least ``min_minutes`` spent in clusters of at least ``min_objects``.
    """
    positions = materialize(
        filter_timestamped_fixes(fixes)
        .groupBy("oid", period_index(60).alias("minute"))
        .agg(F.min(F.struct(*FIX_ORDER)).alias("fix"))
        .select("oid", "minute", "fix.x", "fix.y")
    )

    def find_frequent_keys(df: DataFrame, keys: list[str], min_count: int) -> DataFrame:
        return df.groupBy(*keys).count().filter(F.col("count") >= min_count)

    # Objects are isolated most of the time, so prefilter with a cheap count on a coarse grid.
    cell_size = WIDE_CELL_RADII * radius
    join_keys = ["minute", GRID_KEY]
    shared_cells = find_frequent_keys(
        explode_to_grid_cells(
            positions, rect_from_point(point()).grown(radius), cell_size
        ),
        join_keys,
        2,
    )
    positions = materialize(
        assign_grid_cell(positions, cell_size)
        .join(shared_cells, join_keys, "semi")
        .drop(GRID_KEY)
    )

    clustered = positions.join(
        group_by_proximity(positions, radius, ["minute"]), ["minute", "x", "y"]
    )
    members = clustered.join(
        find_frequent_keys(clustered, ["group"], min_objects), "group", "semi"
    )

    object_window = Window.partitionBy("oid").orderBy("minute")
    run_window = Window.partitionBy("oid", "run").orderBy("minute")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_hash = F.xxhash64("group")
    return (
        members.select("oid", "minute", "group")
        .withColumn("run", F.col("minute") - F.row_number().over(object_window))
        .withColumns(
            {
                "group_before": F.lag("group").over(run_window),
                "group_after": F.lead("group").over(run_window),
                "signature": F.bit_xor(group_hash).over(run_window),
                "run_minutes": F.count("*").over(full_run_window),
                "run_end": F.max("minute").over(full_run_window),
            }
        )
        .filter(F.col("run_minutes") >= min_minutes)
        .withColumn("signature_before", F.col("signature").bitwiseXOR(group_hash))
    )


def _has_mixed_groups(group_col: str, window: WindowSpec | None = None) -> Column:
    """Return an optionally windowed aggregate that is true if any group is null or they differ."""
    aggregates = F.bool_or(F.isnull(group_col)), F.min(group_col), F.max(group_col)
    has_null, min_group, max_group = (
        agg if window is None else agg.over(window) for agg in aggregates
    )
    return has_null | (min_group != max_group)


def travelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find convoys of three or more objects that stay together for at least ten minutes."""
    return find_convoys(read_table(spark, data_dir, "fixes"))
