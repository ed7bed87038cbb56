"""Streaming jobs over raw lines: exactly-once ingestion and late data monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.functions.clock import calendar_date, month_index, seconds_between
from trailgrid.model import FIX_COLUMNS
from trailgrid.operators.skew import join_summary
from trailgrid.sources.lines import (
    USABLE_FIX_LINES_SQL,
    accepted,
    classify_fix_lines,
    is_accepted,
    rejected,
)
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import stream_table
from trailgrid.streaming.history import DeduplicationStore
from trailgrid.streaming.job import StreamJob


class FixIngest(StreamJob):
    """Appends each timestamped fix in a stream of ``line``s exactly once.

    Duplicates are dropped however late they arrive. Incoming fixes are checked against the target
    table itself, since streaming state would be a second copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._fixes = DeduplicationStore(spark, self.ledger.path, "id", month_index())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(classify_fix_lines(batch))
        valid_fixes = accepted(lines, need_time=True).select(*FIX_COLUMNS)
        self._fixes.add(valid_fixes, batch_id, rejected=rejected(lines, need_time=True))

    def result(self) -> DataFrame:
        return self._fixes.table.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their text and status."""
        return self.ledger.read("rejected")


def stream_fix_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw fix lines into a deduplicated table."""
    job = FixIngest(spark, output or scratch_path(spark, "fix_ingest"))
    return job.catch_up(stream_table(spark, data_dir, "fix_lines"))


INGESTED_FIXES_SQL = f"""
SELECT DISTINCT id, oid, x, y, ts FROM ({USABLE_FIX_LINES_SQL}) WHERE ts IS NOT NULL
"""


class LateFixMonitor(StreamJob):
    """Counts a stream of ``delivery, line`` rows by date and stores the late lines separately.

    A line is late if its timestamp is more than ``grace_seconds`` behind its high-water mark, the
    latest timestamp in any earlier delivery. A Spark watermark would make this depend on
    micro-batch boundaries and drop the late lines. A batch may contain several deliveries or part
    of one. If a delivery arrives after higher-numbered ones, their on-time lines are re-evaluated,
    so the result does not depend on arrival order.
    """

    def __init__(self, spark: SparkSession, path: str, grace_seconds: int = 24 * 3600):
        super().__init__(spark, path)
        self._grace_seconds = grace_seconds

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(
            classify_fix_lines(batch).filter(is_accepted(need_time=True))
        )
        event_times = lines.select(
            "delivery", "ts", F.lit(batch_id).alias("since_entry")
        )
        preceding_window = Window.orderBy("delivery").rowsBetween(
            Window.unboundedPreceding, -1
        )
        deliveries = materialize(
            self._with_earlier("deliveries", event_times, batch_id)
            .groupBy("delivery")
            .agg(F.max("ts").alias("ts"), F.min("since_entry").alias("since_entry"))
            .withColumn("newest_before", F.max("ts").over(preceding_window))
        )
        high_water_marks = deliveries.select("delivery", "newest_before")
        joined = lines.join(high_water_marks, "delivery")
        is_late = self._is_late("newest_before")
        late = joined.filter(is_late)
        on_time = joined.filter(~is_late).drop("newest_before")

        def to_count_deltas(df: DataFrame, n_on_time: int, n_late: int) -> DataFrame:
            deltas = df.select(calendar_date(), F.lit(n_on_time), F.lit(n_late))
            return deltas.toDF("fix_date", "n_on_time", "n_late")

        deltas = to_count_deltas(on_time, 1, 0).union(to_count_deltas(late, 0, 1))
        if (
            batch_id
            and (newly_late := self._overtaken(high_water_marks, batch_id)) is not None
        ):
            deltas, late = deltas.union(
                to_count_deltas(newly_late, -1, 1)
            ), late.unionByName(newly_late)
        daily_counts = (
            self._with_earlier("daily", deltas, batch_id)
            .groupBy("fix_date")
            .agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"))
        )
        self.ledger.commit(
            batch_id,
            daily=daily_counts,
            deliveries=deliveries,
            late=late,
            timely=on_time,
        )

    def result(self) -> DataFrame:
        return self.ledger.latest("daily")

    def late_lines(self) -> DataFrame:
        return self.ledger.read("late")

    def _with_earlier(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        return (
            df.union(self.ledger.latest(table).select(*df.columns)) if batch_id else df
        )

    def _is_late(self, high_water_mark_col: str) -> Column:
        return (
            seconds_between("ts", high_water_mark_col) > self._grace_seconds
        ).eqNullSafe(True)

    def _overtaken(
        self, high_water_marks: DataFrame, batch_id: int
    ) -> DataFrame | None:
        """Return earlier batches' newly late lines, or ``None`` if no high-water mark changed."""
        previous = self.ledger.latest("deliveries").withColumnRenamed(
            "newest_before", "old_mark"
        )
        changed = previous.drop("ts").join(high_water_marks, "delivery")
        changed = changed.filter(~F.col("old_mark").eqNullSafe(F.col("newest_before")))
        if (first_batch_id := changed.agg(F.min("since_entry")).first()[0]) is None:
            return None
        on_time = join_summary(
            self.ledger.read("timely", range(first_batch_id, batch_id)),
            changed,
            ["delivery"],
        )
        newly_late = on_time.filter(
            self._is_late("newest_before") & ~self._is_late("old_mark")
        )
        return materialize(newly_late.drop("old_mark", "since_entry"))


def stream_late_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the delivered fixes per day, split into on time and more than a day late."""
    job = LateFixMonitor(spark, output or scratch_path(spark, "late_fixes"))
    return job.catch_up(stream_table(spark, data_dir, "fix_lines"))


DAILY_LATENESS_SQL = f"""
WITH f AS MATERIALIZED (SELECT delivery, ts FROM ({USABLE_FIX_LINES_SQL}) WHERE ts IS NOT NULL)
SELECT ts::DATE AS fix_date, count(*) FILTER (late IS NOT TRUE) AS n_on_time,
       count(*) FILTER (late) AS n_late
FROM (SELECT ts, ts + INTERVAL 24 HOUR < (SELECT max(ts) FROM f WHERE delivery < l.delivery) AS late
      FROM f l)
GROUP BY ALL
"""
