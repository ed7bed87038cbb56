"""Sessionization: split each object's activity into sessions at inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailgrid.functions.clock import period_index, seconds_between
from trailgrid.model import require_positive

TRIP_PAUSE_SECONDS = 1200


def sessionize_spans(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Add ``session_no`` (1-based) and ``session_start`` to rows with ``oid, start_ts, end_ts``.

    Spans that overlap or are at most ``max_gap_seconds`` apart belong to the same session. Each
    object's spans are sorted in a single task, so pass pre-aggregated spans rather than raw fixes.
    """
    time_window = Window.partitionBy("oid").orderBy("start_ts", "end_ts")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap_seconds = seconds_between(F.max("end_ts").over(preceding_window), "start_ts")
    is_session_start = F.col("opens")
    return spans.withColumn(
        "opens", F.coalesce(gap_seconds > max_gap_seconds, F.lit(True))
    ).select(
        *spans.columns,
        F.count_if(is_session_start).over(cumulative_window).alias("session_no"),
        F.max(F.when(is_session_start, F.col("start_ts")))
        .over(cumulative_window)
        .alias("session_start"),
    )


def sessionize_fixes(points: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Add ``session_no`` and ``session_start`` to timestamped fixes.

    No gap within a time bucket of ``max_gap_seconds`` can exceed the threshold, so sessions are
    computed from one row per object and bucket. This bounds the rows per object by the time range,
    even if a whole fleet shares one ``oid``.
    """
    require_positive("max_pause", max_gap_seconds)
    bucketed = points.withColumn("period", period_index(max_gap_seconds))
    spans = bucketed.groupBy("oid", "period").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    )
    sessions = sessionize_spans(spans, max_gap_seconds).drop("start_ts", "end_ts")
    joined = bucketed.join(sessions, ["oid", "period"])
    return joined.select(*points.columns, "session_no", "session_start")
