"""Test that models beat simple baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    run_duckdb_query,
    collect_rows,
    load_trajectories,
)
from trailgrid.city import CITY_BOX
from trailgrid.learning import forecast, recommend, travel_mode, trips
from trailgrid.model import Box
from trailgrid.operators.cleaning import DISTINCT_POIS_SQL
from trailgrid.operators.kmeans import grid_kmeans
from trailgrid.operators.sequence import LAST_FIXES_SQL
from trailgrid.plans.clusters import destination_centres
from trailgrid.plans.sql_terms import IN_CITY, ON_REPORT_DAY, within_radius_sql
from trailgrid.session import create_local_dataframe
from trailgrid.sources.tables import read_table


def test_travel_mode_accuracy_on_held_out_trajectories(spark, large_data):
    rows = collect_rows(travel_mode.predict_travel_mode(spark, large_data))
    assert sorted(row[:2] for row in rows) == sorted(load_trajectories(large_data))
    assert all(held_out == (id_ % 5 == 0) for id_, _, held_out, _, _ in rows)
    is_correct = [
        label == predicted
        for _, _, held_out, label, predicted in rows
        if held_out and label
    ]
    assert fmean(is_correct) >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark):
    fixes_df = create_df(
        spark, "fixes", [(id_, 1, 0.0, 0.0, at(0)) for id_ in (1, 2, 5)]
    )
    raw_labels = [
        (5, " Car "),
        (5, "car"),
        (5, "boat"),
        (1, "bus"),
        (1, "bike"),
        (2, None),
        (3, "walk"),
    ]
    labels_df = create_df(
        spark, "trip_labels", [(id_, 1, label) for id_, label in raw_labels]
    )
    assert_same_rows(
        travel_mode.classify_trajectories(fixes_df, labels_df),
        [
            (1, 1, False, None, None),
            (2, 1, False, None, None),
            (5, 1, True, "car", None),
        ],
    )


def test_trip_duration_model_beats_median_baseline(spark, large_data):
    tracks = load_trajectories(large_data)
    durations = {
        key: (track[-1][0] - track[0][0]).total_seconds()
        for key, track in tracks.items()
    }
    baseline = median(
        value for (id_, _), value in durations.items() if value and id_ % 5
    )
    rows = collect_rows(trips.predict_trip_duration(spark, large_data))
    assert {row[:2]: row[2] for row in rows} == {
        k: s for k, s in durations.items() if s and k[0] % 5 == 0
    }
    error = median(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert error <= 0.85 * median(abs(row[2] - baseline) for row in rows)


def test_held_out_targets_do_not_affect_predictions(spark):
    def predict(extra_seconds, extra_metres):
        rows = [
            (id_, 1, 200.0 * n, 0.0, at(60 * n))
            for id_ in range(1, 12)
            for n in range(11)
        ]
        rows += [
            (
                id_,
                1,
                2200.0 + extra_metres * (id_ % 5 == 0),
                0.0,
                at(660 + extra_seconds * (id_ % 5 == 0)),
            )
            for id_ in range(1, 12)
        ]
        fixes_df = create_df(spark, "fixes", rows)
        return (
            trips.predict_durations(fixes_df)
            if extra_seconds
            else trips.predict_destinations(fixes_df)
        )

    assert_same_rows(predict(9000, 0).select("predicted_seconds"), [(660.0,)] * 2)
    assert_same_rows(
        predict(0, 9000).select("predicted_x", "predicted_y"), [(2200.0, 0.0)] * 2
    )


def test_destination_model_beats_last_known_position_baseline(spark, large_data):
    rows = collect_rows(trips.predict_destination(spark, large_data))
    assert {row[:6] for row in rows} == {
        (*key, *track[len(track) // 2 - 1][1:], *track[-1][1:])
        for key, track in load_trajectories(large_data).items()
        if len(track) >= 10 and key[0] % 5 == 0
    }
    error = median(math.dist(row[4:6], row[6:8]) for row in rows)
    assert error <= 0.5 * median(math.dist(row[4:6], row[2:4]) for row in rows)


def test_forecast_beats_previous_year_and_mean_baselines(spark, large_data):
    counts_sql = f"""
    SELECT year(ts) - 2008, month(ts) - 1, hour(ts), count(DISTINCT (id, oid))
    FROM fixes WHERE {IN_CITY} AND {ON_REPORT_DAY} GROUP BY ALL"""
    traffic = np.zeros((2, 12, 24))
    for year, month, hour, n in run_duckdb_query(large_data, counts_sql).fetchall():
        traffic[year, month, hour] = n
    previous_year, actual = traffic.reshape(2, -1)
    _, _, reported, predicted = zip(
        *sorted(collect_rows(forecast.forecast_city_traffic(spark, large_data)))
    )
    assert list(reported) == list(actual)
    baseline_errors = [
        np.linalg.norm(actual - baseline)
        for baseline in (previous_year, previous_year.mean())
    ]
    assert np.linalg.norm(actual - predicted) < min(baseline_errors)

    history_df = read_table(spark, large_data, "fixes").filter(F.year("ts") < 2009)
    history_only_forecast = sorted(
        collect_rows(forecast.forecast_year(history_df, 2009))
    )
    assert tuple(row[3] for row in history_only_forecast) == predicted


def test_forecast_captures_yearly_seasonality(spark):
    days = [
        datetime(year, month, day)
        for year in (2007, 2008)
        for month in range(1, 13)
        for day in range(1, 8)
    ]
    rows = [
        (n, k, *CITY_BOX.centre, ts)
        for n, ts in enumerate(days)
        for k in range(1 + 3 * (ts.month == 6))
    ]
    predicted = (
        forecast.forecast_year(create_df(spark, "fixes", rows), 2009)
        .filter("hour = 0")
        .collect()
    )
    assert predicted[5].forecast_n > 3 * predicted[4].forecast_n


def test_recommendations_beat_popularity_baseline(spark, large_data):
    interactions_sql = f"""
    SELECT DISTINCT oid, poi_id
    FROM ({LAST_FIXES_SQL}) e JOIN ({DISTINCT_POIS_SQL}) p ON {within_radius_sql("e", "p")}"""
    interactions = set(run_duckdb_query(large_data, interactions_sql).fetchall())
    held_out = {
        (oid, poi_id) for oid, poi_id in interactions if (oid - poi_id) % 5 == 0
    }
    training = interactions - held_out
    visitor_counts = Counter(poi_id for _, poi_id in training)
    by_popularity = sorted(
        visitor_counts, key=lambda poi_id: (-visitor_counts[poi_id], poi_id)
    )

    recommendations = defaultdict(dict)
    for oid, rank, poi_id in collect_rows(recommend.recommend_pois(spark, large_data)):
        assert poi_id in visitor_counts and (oid, poi_id) not in training
        recommendations[oid][poi_id] = rank
    assert recommendations.keys() == {oid for oid, _ in training}
    assert all(
        sorted(ranks.values()) == list(range(1, 11))
        for ranks in recommendations.values()
    )

    baseline = {
        oid: [p for p in by_popularity if (oid, p) not in training][:10]
        for oid in recommendations
    }
    hits, baseline_hits = (
        sum(
            (oid, poi_id) in held_out
            for oid in pois_by_oid
            for poi_id in pois_by_oid[oid]
        )
        for pois_by_oid in (recommendations, baseline)
    )
    assert hits >= 5 * baseline_hits


def test_recommends_distant_poi_based_on_co_visitation(spark):
    pois_df = create_df(spark, "pois", [(n, None, 1000.0 * n, 0.0) for n in range(40)])
    interactions = [(oid, poi) for oid in range(2, 6) for poi in (0, 39)] + [(1, 0)]
    interactions += [(10 * poi + n, poi) for poi in range(1, 39) for n in range(6)]
    interactions_df = create_local_dataframe(
        spark, interactions, "oid long, poi_id long"
    )
    assert collect_rows(
        recommend.recommend_top_k(interactions_df, pois_df, k=1).filter("oid = 1")
    ) == [(1, 1, 39)]


def test_history_start_year_ignores_clock_reset_outliers():
    assert (
        forecast.find_history_start_year(
            [2000, 2007, 2008, 2010, 2011, 2012], before=2012
        )
        == 2007
    )
    assert forecast.find_history_start_year([2012], before=2012) == 2011


def test_recommends_all_unvisited_candidates_when_fewer_than_k(spark):
    pois_df = create_df(spark, "pois", [(n, None, 1000.0 * n, 0.0) for n in range(5)])
    interactions_df = create_local_dataframe(
        spark, [(1, 0), (2, 0), (2, 1), (2, 2), (2, 3), (3, 3)], "oid long, poi_id long"
    )
    recommendations_df = recommend.recommend_top_k(
        interactions_df, pois_df, neighbours=1
    )
    assert_same_rows(
        recommendations_df,
        [(1, 1, 1), (1, 2, 3), (1, 3, 2), (3, 1, 2), (3, 2, 0), (3, 3, 1)],
    )


def within_cluster_sum_of_squares(points, labels):
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_destination_centres_converge_and_beat_grid_baseline(spark, large_data):
    points = np.array(
        run_duckdb_query(
            large_data, f"SELECT x, y FROM ({LAST_FIXES_SQL}) WHERE {IN_CITY}"
        ).fetchall()
    )
    cluster_ids, xs, ys, sizes = zip(
        *collect_rows(destination_centres(spark, large_data))
    )
    assert cluster_ids == tuple(range(1, 17)) and list(xs) == sorted(xs)

    squared_distances = ((points[:, None] - np.column_stack([xs, ys])) ** 2).sum(axis=2)
    assert tuple(np.bincount(squared_distances.argmin(axis=1))) == sizes
    cost = squared_distances.min(axis=1).sum()
    assert (
        within_cluster_sum_of_squares(points, squared_distances.argmin(axis=1))
        >= 0.99 * cost
    )
    grid_cells = (
        (points - (CITY_BOX.min_x, CITY_BOX.min_y))
        * 4
        // (CITY_BOX.width, CITY_BOX.height)
    )
    assert cost <= within_cluster_sum_of_squares(points, grid_cells.clip(0, 3) @ (4, 1))


@pytest.mark.parametrize("n_positions", [3, 6])
def test_kmeans_avoids_empty_clusters_for_concentrated_positions(spark, n_positions):
    rows = [(0.1 * n, 0.1, 3) for n in range(n_positions)]
    positions_df = create_local_dataframe(
        spark, rows, "x double, y double, weight bigint"
    )
    sizes = [
        row.n
        for row in grid_kmeans(positions_df, Box(0, 0, 100, 100), side=2).collect()
    ]
    assert (
        len(sizes) == min(n_positions, 4)
        and min(sizes) >= 3
        and sum(sizes) == 3 * n_positions
    )
