"""Tests that task count scales with row count, regardless of the session's partition count."""

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df
from trailgrid import session
from trailgrid.learning.travel_mode import extract_motion_features
from trailgrid.operators import sequence
from trailgrid.operators.packs import SpatialBitmaskIndex
from trailgrid.plans import network
from trailgrid.plans.traffic import travel_steps
from trailgrid.plans.trajectories import filter_speed_spikes
from trailgrid.plans.visits import filter_stay_candidates


@pytest.fixture
def fixes(spark, monkeypatch):
    """400 trajectories of five fixes each, with ``ROWS_PER_TASK`` set to target 20 tasks."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = [
        (n, n, 20.0 * i, 1000.0 * n, at(10 * i)) for n in range(400) for i in range(5)
    ]
    return create_df(spark, "fixes", rows)


def assert_max_task_share(df, expected_count, share=0.12):
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    assert len(partition_ids) == expected_count
    assert partition_ids.value_counts().max() <= share * expected_count


def test_fixes_in_sequence_limits_task_size(fixes):
    assert_max_task_share(sequence.fixes_in_sequence(fixes.union(fixes)), 2000)


def test_bitmask_merge_limits_task_size(fixes):
    index = SpatialBitmaskIndex(fixes.where("x = 0").select("x", "y"), 100.0)
    assert_max_task_share(index.reached_by(fixes, ["id", "oid"]), 400, share=0.33)


def test_compute_steps_limits_task_size(fixes):
    assert_max_task_share(sequence.compute_steps(fixes), 1600)


def test_running_sum_limits_task_size(fixes):
    df = fixes.withColumn("stretch", F.lit(1))
    assert_max_task_share(sequence.in_sequence(df, fixes, running=["stretch"]), 2000)


def test_filter_stay_candidates_limits_task_size(fixes):
    points_df = sequence.fixes_in_sequence(fixes).repartition(1)
    assert_max_task_share(filter_stay_candidates(points_df, 200.0, 300), 2000)


def test_filter_speed_spikes_limits_task_size(fixes):
    assert_max_task_share(filter_speed_spikes(fixes), 2000)


def test_travel_steps_limits_task_size(fixes):
    assert_max_task_share(travel_steps(fixes), 1600)


def test_compute_crossing_times_limits_task_size(fixes, monkeypatch):
    def checked_in_sequence(*args):
        entries_df = sequence.in_sequence(*args)
        assert_max_task_share(entries_df, 800)
        return entries_df

    monkeypatch.setattr(network, "in_sequence", checked_in_sequence)
    assert network.compute_crossing_times(fixes, 50.0).count() == 400


def test_extract_motion_features_limits_task_size(fixes):
    assert_max_task_share(extract_motion_features(fixes), 400)


def test_cell_transition_extraction_limits_task_size(fixes, monkeypatch):
    def checked_fixes_in_sequence(df):
        points_df = sequence.fixes_in_sequence(df)
        assert_max_task_share(points_df, 2000)
        return points_df

    monkeypatch.setattr(network, "fixes_in_sequence", checked_fixes_in_sequence)
    assert network.rank_cells(fixes, 50.0, iterations=1).count() == 800
