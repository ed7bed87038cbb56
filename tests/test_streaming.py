"""Tests that streaming jobs match batch results regardless of batch boundaries or restarts."""

import os
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    at,
    collect_rows,
    stopping_before_commit,
    write_tables,
)
from trailgrid.sources import tables
from trailgrid.sources.lines import stream_lines
from trailgrid.sources.tables import stream_table
from trailgrid.streaming import geofences, ingest, tracking, traffic
from trailgrid.streaming.job import StreamJob

REFERENCE_SQL_BY_JOB = {
    geofences.stream_geofence_events: geofences.GEOFENCE_EVENTS_SQL,
    ingest.stream_fix_ingest: ingest.INGESTED_FIXES_SQL,
    ingest.stream_late_fixes: ingest.DAILY_LATENESS_SQL,
    tracking.stream_latest_position: tracking.LATEST_POSITIONS_SQL,
    tracking.stream_quadrant_flows: tracking.QUADRANT_FLOWS_SQL,
    tracking.stream_trip_sessions: tracking.TRIP_SESSIONS_SQL,
    traffic.stream_crowd_alerts: traffic.CROWD_ALERTS_SQL,
    traffic.stream_hourly_traffic: traffic.HOURLY_TRAFFIC_SQL,
    traffic.stream_poi_popularity: traffic.LIVE_POPULARITY_SQL,
}
NUM_BATCHES = 3

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def write_input_batch(source_dir, input_dir, batch_index):
    """Write one batch of fixes and raw lines to ``input_dir``. Event times are unordered."""
    for name in ("fixes", "fix_lines"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        batch_size = len(table) // NUM_BATCHES + 1
        (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table.slice(batch_index * batch_size, batch_size),
            input_dir / f"{name}.parquet/{batch_index}.parquet",
        )


@parametrize_jobs
def test_single_batch_matches_reference_sql(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), small_data, REFERENCE_SQL_BY_JOB[job])


@parametrize_jobs
def test_out_of_order_input_with_failures_before_and_after_commit(
    spark, awkward_data, tmp_path, job
):
    for name in ("pois", "geofences"):
        os.symlink(f"{awkward_data}/{name}.parquet", tmp_path / f"{name}.parquet")

    def run_job():
        return job(spark, str(tmp_path), f"{tmp_path}/output")

    write_input_batch(awkward_data, tmp_path, 0)
    run_job()

    write_input_batch(awkward_data, tmp_path, 1)
    with stopping_before_commit(entry=1, ledger_name="result"):
        run_job()

    original_apply_once = StreamJob._apply_once

    def apply_then_fail(*args):
        original_apply_once(*args)
        raise InterruptedError("stopped on purpose")

    with mock.patch.object(StreamJob, "_apply_once", apply_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            run_job()

    # Lower the limit so that the last batch has too many ids for predicate pushdown.
    write_input_batch(awkward_data, tmp_path, 2)
    with mock.patch.object(tables, "MAX_PUSHED_IDS", 2):
        assert_matches_sql(run_job(), awkward_data, REFERENCE_SQL_BY_JOB[job])


def test_late_lines_are_quarantined(spark, tmp_path):
    day_seconds = 24 * 3600
    arrivals = [
        (1, 5 * day_seconds),
        (1, 0),
        (3, 4 * day_seconds),
        (3, 4 * day_seconds - 1),
    ]
    lines = [
        (n, delivery, f"1,1,0,0,{at(event_time)}")
        for n, (delivery, event_time) in enumerate(arrivals)
    ]
    job = ingest.LateFixMonitor(spark, f"{tmp_path}/output")
    job.catch_up(
        stream_table(spark, write_tables(tmp_path, fix_lines=lines), "fix_lines")
    )
    assert collect_rows(job.late_lines().select("line_id", "delivery", "line")) == [
        lines[3]
    ]


def test_lateness_is_recomputed_per_batch_for_out_of_order_deliveries(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    lines = pq.read_table(f"{small_data}/fix_lines.parquet")
    input_dir = tmp_path / "fix_lines.parquet"
    input_dir.mkdir()
    batch_size = len(lines) // NUM_BATCHES + 1
    for arrival_order, batch_index in enumerate([2, 0, 1]):
        pq.write_table(
            lines.sort_by("delivery").slice(batch_index * batch_size, batch_size),
            input_dir / f"{batch_index}.parquet",
        )
        os.utime(
            input_dir / f"{batch_index}.parquet",
            (10**9 + arrival_order, 10**9 + arrival_order),
        )

    job = ingest.LateFixMonitor(spark, f"{tmp_path}/output")
    daily_df = job.catch_up(stream_table(spark, str(tmp_path), "fix_lines"))
    assert job.ledger.entries() == [0, 1, 2]
    assert_matches_sql(daily_df, small_data, ingest.DAILY_LATENESS_SQL)
    late_ids = collect_rows(job.late_lines().select("line_id"))
    assert (
        len(set(late_ids))
        == len(late_ids)
        == sum(row.n_late for row in daily_df.collect())
    )


def test_running_query_ingests_new_text_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ingest.FixIngest(spark, f"{tmp_path}/output")
    query = job.start(stream_lines(spark, str(input_dir)))
    # Synthetic files: each has an invalid line, and the second has a reformatted duplicate fix.
    file_contents = [
        f"1,1,10,0,{at(0)}\njunk\n",
        f'"1", 1 ,1e1,0.0,{at(0)}\n1,1,11,0,{at(0)}\n1,1,1,1,\n',
    ]
    try:
        for file_number, text in enumerate(file_contents, 1):
            (tmp_path / "upload").write_text(text)
            (tmp_path / "upload").rename(input_dir / f"{file_number}.csv")
            query.processAllAvailable()
            assert job.result().count() == job.quarantine().count() == file_number
    finally:
        query.stop()
