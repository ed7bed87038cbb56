"""Test how intermediate row counts of expensive plans scale with data density."""

import random

import numpy as np

from tests.support import assert_same_rows, at, create_df
from trailgrid.operators import skew
from trailgrid.operators.hot_cells import plan_tiled_radius_join
from trailgrid.operators.meetings import find_meetings, aggregate_observations
from trailgrid.operators.neighbourhood import sum_weights_within_radius
from trailgrid.operators.sequence import fixes_in_sequence
from trailgrid.plans.encounters import find_convoys, find_candidate_spans
from trailgrid.plans.visits import filter_stay_candidates
from trailgrid.session import create_local_dataframe


def test_4x_density_shuffles_at_most_about_8x_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 400)
    monkeypatch.setattr(skew, "MAX_DEALT_ROWS", 800)

    def generate_points(n):
        positions = np.random.default_rng(n).random((n, 2)) * 200
        rows = [(x, y, 1) for x, y in positions.tolist()]
        return positions, create_local_dataframe(
            spark, rows, "x double, y double, weight bigint"
        )

    def count_shuffled_rows(points_df):
        join = plan_tiled_radius_join(points_df.drop("weight"), points_df, [100.0])
        return join.left.count() + join.right.count()

    (positions, sparse_df), (_, dense_df) = generate_points(8000), generate_points(
        32_000
    )
    assert count_shuffled_rows(dense_df) <= 8.8 * count_shuffled_rows(sparse_df)
    expected = [
        (*p, int((((positions - p) ** 2).sum(axis=1) <= 1e4).sum()))
        for p in positions.tolist()
    ]
    assert_same_rows(
        sum_weights_within_radius(sparse_df.drop("weight"), sparse_df, 100.0), expected
    )


def test_object_alternating_between_stationary_groups_adds_no_candidate_spans(spark):
    def create_fixes(n_minutes):
        return create_df(
            spark,
            "fixes",
            [
                (
                    oid,
                    oid,
                    400.0 * (minute % 2 if oid == 6 else oid // 3),
                    0.0,
                    at(60 * minute),
                )
                for oid in range(7)
                for minute in range(n_minutes)
            ],
        )

    assert find_candidate_spans(create_fixes(400), 100.0, 3, 10).count() <= 6 * 400
    assert_same_rows(
        find_convoys(create_fixes(100)),
        [(ids, at(0), at(60 * 99), 3) for ids in ("0,1,2", "3,4,5")],
    )


def test_meetings_exclude_same_object_pairs_in_dense_cell(spark):
    rng = random.Random(1)
    dense_rows = [
        (n, 1, rng.uniform(10, 60), rng.uniform(10, 60), at(n % 50))
        for n in range(100_000)
    ]
    observations_df = aggregate_observations(
        create_df(spark, "fixes", [*dense_rows, (0, 2, 30.0, 30.0, at(25))])
    )
    assert find_meetings(observations_df, 100.0, 60).count() == len(dense_rows)


def test_stay_candidate_filter_prunes_moving_fixes(spark):
    track = [(1, 1, 100.0 * min(n, 500), 0.0, at(10 * n)) for n in range(560)]
    candidates_df = filter_stay_candidates(
        fixes_in_sequence(create_df(spark, "fixes", track)), 200.0, 300
    )
    candidate_seqs = {row.seq for row in candidates_df.collect()}
    assert candidate_seqs >= set(range(499, 561)) and len(candidate_seqs) <= 120
