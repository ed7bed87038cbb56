"""Tests that jobs avoid redundant scans and computation while still handling edge-case rows."""

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    write_tables,
)
from trailgrid.operators import grid, neighbourhood, skew
from trailgrid.plans import proximity, radius_study
from trailgrid.streaming import traffic


@pytest.fixture
def odd_data(tmp_path):
    """Synthetic tables with duplicates, reused ids, a stationary logger and invalid rows.

    Invalid rows have no timestamp, or have null or non-finite coordinates.
    """
    moving = [
        (n % 3, n % 2, 25.0 * (n % 40), 25.0 * (n // 40) - 50, at(n))
        for n in range(200)
    ]
    stationary = [(1, 1, 800.0, 0.0, at(86_400 * n)) for n in range(40)]
    invalid = [
        (1, 1, 0.0, 0.0, None),
        (1, 1, None, 0.0, at(0)),
        (1, 1, math.nan, math.inf, at(0)),
    ]
    pois = [
        (1, "a=b", 0.0, 0.0),
        (1, "", 50.0, 0.0),
        (2, None, 800.0, 100.0),
        (3, "", None, 0.0),
    ]
    return write_tables(
        tmp_path, fixes=(moving + stationary + invalid) * 2, pois=pois * 2
    )


@pytest.fixture
def as_if_crowded(monkeypatch):
    """Force the dense-data path: bulk counting in wide cells, none large enough to be split."""
    monkeypatch.setattr(neighbourhood, "CROWDED_PAIRS_PER_ROW", -1)


@pytest.fixture
def planning_scans(monkeypatch):
    """Record the number of file scans in each join size estimate."""
    original_estimate = skew._estimate
    scan_counts = []

    def estimate_spy(*args):
        sizes_df = original_estimate(*args)
        scan_counts.append(count_plan_nodes(sizes_df, "FileScan"))
        return sizes_df

    monkeypatch.setattr(skew, "_estimate", estimate_spy)
    return scan_counts


def count_plan_nodes(df, pattern):
    """Count the operators matching ``pattern`` in the physical plan."""
    return len(re.findall(pattern, df.select("*")._jdf.queryExecution().simpleString()))


@pytest.mark.parametrize("name", radius_study.RANKINGS)
def test_study_report_does_not_scan_rows_for_other_radii(
    spark, tmp_path, monkeypatch, name
):
    # Synthetic lines with duplicates, a reused id, a missing timestamp and malformed records.
    fixes = [f"{n % 3},{n % 2},{70 * n},0,{at(n)}" for n in range(20)] * 2
    fixes += ["1,1,5,5,", f"1,,5,5,{at(0)}", "junk", "", None]
    pois = [
        "1,a=b,0,50",
        "1,a=b,0,50",
        "1,a=c,700,250",
        "2,,700,450",
        "3,a=b,,0",
        "",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        fix_lines=[(n, 1, line) for n, line in enumerate(fixes)],
        poi_lines=enumerate(pois),
    )
    ranking = radius_study.RANKINGS[name]
    scanned_row_counts = []

    def write_spy(df, *args, **kwargs):
        source_df = spark.read.parquet(*df.inputFiles())
        scanned_row_counts.append(count_plan_nodes(df, "FileScan") * source_df.count())
        return ranking.write(df, *args, **kwargs)

    monkeypatch.setitem(radius_study.RANKINGS, name, ranking._replace(write=write_spy))
    study_df = radius_study.run_radius_study(spark, data_dir, names=[name])
    expected_sql = f"FROM ({radius_study.RADIUS_STUDY_SQL}) WHERE report = '{name}'"
    assert_matches_sql(study_df, data_dir, expected_sql)
    assert (
        scanned_row_counts == [max(report.n_rows for report in study_df.collect())] * 5
    )


def test_self_join_planning_uses_single_scan(
    spark, odd_data, as_if_crowded, planning_scans
):
    neighbours_df = proximity.distance_self_join(spark, odd_data)
    assert_matches_sql(neighbours_df, odd_data, proximity.DISTANCE_SELF_JOIN_SQL)
    assert planning_scans == [1]


def test_self_join_counts_neighbours_with_single_shuffle(
    spark, odd_data, as_if_crowded
):
    neighbours_df = proximity.distance_self_join(spark, odd_data)
    assert_matches_sql(neighbours_df, odd_data, proximity.DISTANCE_SELF_JOIN_SQL)
    assert count_plan_nodes(neighbours_df, "Exchange") == 1


def test_self_join_handles_empty_input(spark, empty_data, as_if_crowded):
    neighbours_df = proximity.distance_self_join(spark, empty_data)
    assert_matches_sql(neighbours_df, empty_data, proximity.DISTANCE_SELF_JOIN_SQL)


def test_single_sample_detects_hot_key_at_both_cell_widths(spark):
    weight = F.when(F.col("id") == 777, 2_000_000).otherwise(1).alias("weight")
    points_df = spark.range(10_000).select(
        F.expr("id * 10D AS x"), F.lit(50.0).alias("y"), weight
    )
    for estimate in grid.estimate_grid_joins(
        skew.sample_by_weight(points_df), 100.0, [], [2, 8]
    ):
        row_counts = [key.rows for key in estimate.listed_keys]
        assert row_counts == pytest.approx([2_000_000], rel=0.001)
        assert estimate.total.shorter_side < 1000


def test_fix_with_null_owner_counts_as_neighbour(spark):
    fixes = [
        (1, 1, 0.0, 0.0, at(0)),
        (1, None, 10.0, 0.0, at(1)),
        (None, 2, 30.0, 0.0, at(2)),
    ]
    expected_stats = [(3, 1, 2, 30.0), (3, None, None, None), (3, None, 2, 30.0)]
    neighbours_df = proximity.count_neighbours_by_owner(
        create_df(spark, "fixes", fixes)
    )
    assert_same_rows(
        neighbours_df, [fix + stats for fix, stats in zip(fixes, expected_stats)]
    )


def test_micro_batch_is_joined_to_pois_once(spark, odd_data, planning_scans):
    popularity_df = traffic.stream_poi_popularity(spark, odd_data)
    assert_matches_sql(popularity_df, odd_data, traffic.LIVE_POPULARITY_SQL)
    assert planning_scans == [2]
