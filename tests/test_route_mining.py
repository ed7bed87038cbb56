"""Tests for corridor, road network and detour detection on noisy trips over a known street grid."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df
from trailgrid.learning.corridors import find_corridors
from trailgrid.learning.roads import build_road_network
from trailgrid.learning.routes import score_routes

CITY_BLOCK_METRES = 1000.0
TOWN_ORIGIN = complex(-2530.0, 470.0)


def simulate_trajectories(spark, routes, rotation_rad=0.0):
    """Simulate one trajectory per route of grid nodes, at 10 m/s with a noisy fix every 12 s."""
    rng, rows = random.Random(3), []
    for id_, route in enumerate(routes):
        for second in range(0, (len(route) - 1) * 100, 12):
            leg, leg_seconds = divmod(second, 100)
            start, end = (position(node, rotation_rad) for node in route[leg : leg + 2])
            fix = (
                start
                + (end - start) * leg_seconds / 100
                + complex(rng.gauss(0, 4), rng.gauss(0, 4))
            )
            rows.append((id_, id_ % 4, fix.real, fix.imag, at(second)))
    rows += [
        (0, 0, 0.0, 9e6, at(50)),
        (1, 1, None, None, at(1)),
        (99, 9, 5.0, 5.0, None),
    ]
    return create_df(spark, "fixes", rows)


def position(node, rotation_rad=0.0):
    return TOWN_ORIGIN + complex(*node) * CITY_BLOCK_METRES * complex(
        math.cos(rotation_rad), math.sin(rotation_rad)
    )


@pytest.mark.parametrize("turned_by", [0.0, 0.5])
def test_road_network_matches_ground_truth_junctions_and_links(spark, turned_by):
    west_loop = [(0, 0), (1, 0), (1, 1), (0, 1)]
    outer_loop = [(0, 0), (1, 0), (2, 0), (2, 1), (1, 1), (0, 1)]
    routes = [
        loop[n:] + loop[: n + 1]
        for loop in (west_loop, outer_loop)
        for n in range(len(loop))
    ]

    def snap_to_node(x, y):
        [node] = [
            c for c in outer_loop if abs(position(c, turned_by) - complex(x, y)) < 20
        ]
        return node

    links = build_road_network(
        simulate_trajectories(spark, routes, turned_by)
    ).collect()
    edges = [
        frozenset([snap_to_node(r.from_x, r.from_y), snap_to_node(r.to_x, r.to_y)])
        for r in links
    ]
    assert len(edges) == 7
    assert set(edges) == {frozenset(leg) for route in routes for leg in pairwise(route)}
    assert all(link.median_seconds == pytest.approx(100, abs=10) for link in links)


def test_corridors_include_only_frequently_shared_segments(spark):
    main_street = [(n, 0) for n in range(4)]
    routes = (
        [main_street] * 8 + [main_street[::-1]] * 6 + [[(0, 2), (1, 2), (1, 3)]] * 2
    )
    eastbound, westbound = (
        find_corridors(simulate_trajectories(spark, routes))
        .orderBy("heading_deg")
        .collect()
    )
    assert (eastbound.heading_deg, eastbound.n_trajectories, eastbound.n_objects) == (
        0,
        8,
        4,
    )
    assert (westbound.heading_deg, westbound.n_trajectories) == (180, 6)
    assert (
        eastbound.path[0].x < eastbound.path[-1].x
        and westbound.path[0].x > westbound.path[-1].x
    )
    for corridor in (eastbound, westbound):
        assert corridor.length_m == pytest.approx(3 * CITY_BLOCK_METRES, abs=300)
        assert corridor.mean_speed == pytest.approx(10, rel=0.05)
        assert all(abs(vertex.y - TOWN_ORIGIN.imag) < 15 for vertex in corridor.path)


def test_detours_and_rare_routes_are_flagged_as_unusual(spark):
    common_route = [(0, 0), (1, 0), (2, 0), (2, 1), (2, 2)]
    rare_route = [(0, 0), (0, 1), (0, 2), (1, 2), (2, 2)]
    detour = [(0, 0), (1, 0), (1, -1), (2, -1), (3, -1), (3, 0), (2, 0), (2, 1), (2, 2)]
    shifted_routes = [
        [(x + 20, y) for x, y in route] for route in (common_route, detour)
    ]
    scored_df = score_routes(
        simulate_trajectories(
            spark, [*[common_route] * 12, rare_route, detour, *shifted_routes]
        )
    )
    trips = {row.id: row for row in scored_df.collect()}
    assert {id_ for id_, trip in trips.items() if trip.is_unusual} == {12, 13, 15}
    assert (
        trips[12].detour_ratio == pytest.approx(1, abs=0.05)
        and trips[12].off_route_share > 0.7
    )
    assert trips[13].detour_ratio == pytest.approx(2, abs=0.1)
    assert trips[15].n_peers == 1 and trips[15].off_route_share is None
    assert trips[99].kind == "no_travel"


def test_detour_with_stop_is_classified_as_errand(spark):
    detour = [(0, 0), (0, 1), (0, 2), (1, 2), (1, 1), (1, 0)]
    fixes_df = simulate_trajectories(spark, [detour] * 2 + [[(0, 0), (1, 0)]] * 8)
    stop_delay = F.when(
        (fixes_df.id == 1) & (fixes_df.ts > F.lit(str(at(240)))),
        F.expr("INTERVAL 20 MINUTES"),
    )
    stop_fix_df = fixes_df.filter(
        (fixes_df.id == 1) & (fixes_df.ts == F.lit(str(at(240))))
    )
    fixes_df = fixes_df.withColumn(
        "ts", F.coalesce(fixes_df.ts + stop_delay, "ts")
    ).union(stop_fix_df.withColumn("ts", F.expr("ts + INTERVAL 20 MINUTES")))
    labels = {
        row.id: (row.kind, row.is_unusual) for row in score_routes(fixes_df).collect()
    }
    assert (labels[0], labels[1]) == (("one_way", True), ("errand", False))


def test_road_links_do_not_span_recording_gaps(spark):
    loop = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0), (1, 0), (1, 1)]
    before_gap_df = simulate_trajectories(spark, [loop] * 4)
    after_gap_df = before_gap_df.withColumns(
        {"x": before_gap_df.x + 50_000, "ts": F.expr("ts + INTERVAL 6 HOURS")}
    )
    links = build_road_network(before_gap_df.union(after_gap_df)).collect()
    assert [link.length_m for link in links] == [
        pytest.approx(CITY_BLOCK_METRES, abs=40)
    ] * 8


def test_detects_detours_and_round_trips_in_fleet_data(spark):
    rng = random.Random(4)

    def build_route(*waypoints):
        route = [waypoints[0]]
        for waypoint in waypoints[1:]:
            for axis in rng.sample([0, 1], 2):
                while route[-1][axis] != waypoint[axis]:
                    step = 1 if waypoint[axis] > route[-1][axis] else -1
                    route.append(
                        tuple(v + step * (n == axis) for n, v in enumerate(route[-1]))
                    )
        return route

    nodes = [(x, y) for x in range(8) for y in range(8)]
    direct_trips = [build_route(*rng.sample(nodes, 2)) for _ in range(200)]
    detours = [
        build_route((x, y), (x, y + 3), (x + 3, y + 3), (x + 3, y))
        for x, y in nodes[:40:4]
    ]
    round_trips = [
        build_route((x, 0), (x + 2, 0), (x + 2, 2), (x, 2), (x, 0)) for x in (0, 3, 6)
    ]
    scored_df = score_routes(
        simulate_trajectories(
            spark, [*detours, *round_trips, *direct_trips]
        ).withColumn("oid", F.lit(1))
    )
    trips = {row.id: row for row in scored_df.collect()}

    assert len(trips) == 213
    assert [trips[id_].kind for id_ in (9, 10)] == ["one_way", "round_trip"]
    flagged_ids = {id_ for id_, trip in trips.items() if trip.is_unusual}
    anomaly_ids = set(range(13))
    assert len(flagged_ids & anomaly_ids) >= 0.9 * len(anomaly_ids)
    assert len(flagged_ids & anomaly_ids) >= 0.8 * len(flagged_ids)
    assert sum(
        trip.off_route_share is not None for trip in trips.values()
    ) >= 0.9 * len(trips)
