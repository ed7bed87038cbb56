"""Test the sequential and iterative jobs against brute-force Python implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from statistics import fmean

import pytest

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    is_near,
    collect_rows,
    load_trajectories,
    write_tables,
)
from trailgrid.city import CITY_CENTRE
from trailgrid.operators import sequence, simplify
from trailgrid.operators.simplify import get_simplified_segments
from trailgrid.plans.encounters import travelling_groups
from trailgrid.plans.network import cell_rank, travel_time_reach
from trailgrid.plans.proximity import DISTANCE_JOIN_SQL
from trailgrid.plans.routines import frequent_travel_sequences
from trailgrid.plans.trajectories import simplify_trajectories, stay_points
from trailgrid.plans.visits import best_coverage_sites

pytestmark = pytest.mark.usefixtures("in_small_pieces")

MINUTE = timedelta(minutes=1)


def get_grid_cell(fix):
    return math.floor(fix[1] / 500), math.floor(fix[2] / 500)


def brute_force_stays(data_dir):
    for key, track in load_trajectories(data_dir).items():
        anchor = 0
        while anchor < len(track):
            end = anchor
            while end < len(track) and is_near(track[end][1:], track[anchor][1:], 200):
                end += 1
            times, xs, ys = zip(*track[anchor:end])
            if times[-1] - times[0] >= 20 * MINUTE:
                yield (*key, times[0], times[-1], fmean(xs), fmean(ys), len(times))
                anchor = end
            else:
                anchor += 1


def distance_to_segment(fix, start, end):
    p, a, b = (complex(x, y) for _, x, y in (fix, start, end))
    fraction = 0 if a == b else min(max(((p - a) / (b - a)).real, 0), 1)
    return abs(p - a - fraction * (b - a))


def douglas_peucker_size(track):
    if len(track) <= 2:
        return len(track)
    errors = [distance_to_segment(fix, track[0], track[-1]) for fix in track]
    split_index = errors.index(max(errors))
    if errors[split_index] <= 25:
        return 2
    return (
        douglas_peucker_size(track[: split_index + 1])
        + douglas_peucker_size(track[split_index:])
        - 1
    )


def test_simplified_segments_are_independent_of_task_row_limit(spark, monkeypatch):
    rng, position, fixes = random.Random(2), 0j, []
    for n in range(300):
        position += complex(rng.randint(-1, 3), rng.randint(-2, 2)) * 20
        fixes += [(1, 1, position.real, position.imag, at(n * 10))]
        fixes += [(2, 1, 10.0 * n + 5000 * (n > 99), 0.0, at(n * 10))]
    fixes_df = create_df(spark, "fixes", [*fixes, *fixes[:9], (3, 1, 0.0, 0.0, at(0))])
    expected = collect_rows(get_simplified_segments(fixes_df, 25.0))
    monkeypatch.setattr(sequence, "MAX_TASK_ROWS", 60)
    segments_df = get_simplified_segments(fixes_df, 25.0)
    assert_same_rows(segments_df, expected)
    assert sum(row.n_steps for row in segments_df.collect()) == 2 * 299
    assert collect_rows(segments_df.filter("id = 2").select("n_steps", "gap_m")) == [
        (299, 5010.0)
    ]


def test_long_zigzag_is_preserved_with_limited_farthest_point_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(sequence, "MAX_TASK_ROWS", 60)
    monkeypatch.setattr(simplify, "MAX_FARTHEST_SPLITS", 1)
    fixes = [(1, 1, 100.0 * n, 100.0 * (n % 2), at(n)) for n in range(200)]
    assert_same_rows(simplify.simplify(create_df(spark, "fixes", fixes), 25.0), fixes)


@pytest.fixture
def errands(tmp_path):
    """Write trips between five cells over three days for six objects and one high-volume object."""
    rng = random.Random(3)
    fixes = [
        (
            id_,
            oid,
            1000.0 * rng.randint(-2, 2),
            0.0,
            at(id_ % 3 * 86_400 + id_ // 6 * 60 + offset_s),
        )
        for oid in range(7)
        for id_ in range(9 if oid else 90)
        for offset_s in (0, 30)
    ]
    return write_tables(tmp_path, fixes=[*fixes, *fixes[:5], (1, 1, None, 0.0, at(-9))])


@pytest.mark.parametrize("data", ["medium_data", "errands"])
def test_frequent_travel_sequences(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_cells = defaultdict(list)
    tracks = load_trajectories(data_dir).items()
    for (_, oid), track in sorted(tracks, key=lambda item: (item[1][0][0], item[0])):
        for ts, x, y in (track[0], track[-1]):
            daily_cells[oid, track[0][0].date()].append(
                f"{math.floor(x / 1000)},{math.floor(y / 1000)}"
            )

    def mine_patterns(prefix, suffixes):
        for cell in {cell for _, cells in suffixes for cell in cells}:
            projected = [
                (oid, cells[cells.index(cell) + 1 :])
                for oid, cells in suffixes
                if cell in cells
            ]
            if (n_objects := len({oid for oid, _ in projected})) >= 3:
                if prefix:
                    yield ">".join([*prefix, cell]), len(prefix) + 1, len(
                        projected
                    ), n_objects
                yield from mine_patterns([*prefix, cell], projected)

    sequences = [
        (oid, [cell for cell, _ in groupby(cells)])
        for (oid, _), cells in daily_cells.items()
    ]
    expected = list(mine_patterns([], sequences))
    assert expected
    assert_same_rows(frequent_travel_sequences(spark, data_dir), expected)


def test_simplified_point_count_matches_douglas_peucker(spark, medium_data):
    expected = sum(map(douglas_peucker_size, load_trajectories(medium_data).values()))
    assert simplify_trajectories(spark, medium_data).count() == expected


def brute_force_clusters_by_minute(data_dir):
    first_fixes = defaultdict(dict)
    for (_, oid), track in load_trajectories(data_dir).items():
        for fix in track:
            fix_by_oid = first_fixes[fix[0].replace(second=0)]
            fix_by_oid[oid] = min(fix, fix_by_oid.get(oid, fix))
    clusters = defaultdict(set)
    for minute, fix_by_oid in first_fixes.items():
        components = {oid: frozenset([oid]) for oid in fix_by_oid}
        for a, b in combinations(fix_by_oid, 2):
            if is_near(fix_by_oid[a][1:], fix_by_oid[b][1:], 100):
                components.update(
                    dict.fromkeys(
                        components[a] | components[b], components[a] | components[b]
                    )
                )
        clusters[minute] = {
            members for members in components.values() if len(members) >= 3
        }
    return clusters
