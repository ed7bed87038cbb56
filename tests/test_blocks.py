"""The array helpers for crowded cells, against testing every pair."""

from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from trailgrid.functions import blocks

coordinates = st.integers(-6, 6).map(float) | st.floats(-8, 8)
labelled_points = st.lists(
    st.tuples(coordinates, coordinates, st.integers(0, 2)), min_size=1, max_size=60
)
radii = st.sampled_from([0.5, 1.0, 5.0, 30.0])
patch_small_blocks = mock.patch.multiple(blocks, _BLOCK_PAIRS=4, _BLOCK_PROBES=1)


def split(rows):
    table = np.array(rows).T
    return table[:2], table[2].astype(int)


def pairwise_squared_distances(probes, points):
    return ((probes[:, :, None] - points[:, None, :]) ** 2).sum(axis=0)


@patch_small_blocks
@settings(deadline=None, database=None)
@given(labelled_points, labelled_points, st.lists(radii, min_size=1, max_size=3))
def test_blocks_hold_each_near_pair_once_per_radius(left, right, several):
    (probes, _), (points, _) = split(left), split(right)
    seen = np.zeros((len(several), len(left), len(right)), dtype=int)
    for number, rows, columns, near in blocks.iter_neighbour_blocks(
        probes, points, several
    ):
        seen[number][np.ix_(rows, columns)] += 1 if near is None else near
    assert (
        seen
        == [
            pairwise_squared_distances(probes, points) <= radius * radius
            for radius in several
        ]
    ).all()


@patch_small_blocks
@settings(deadline=None, database=None)
@given(labelled_points, labelled_points, st.integers(1, 7))
def test_nearest_points_break_ties_by_index(left, right, k):
    (probes, _), (points, _) = split(left), split(right)
    squared = pairwise_squared_distances(probes, points)
    indices, found = blocks.find_k_nearest(probes, points, k)
    assert (indices == squared.argsort(axis=1, kind="stable")[:, :k]).all()
    assert (found == np.sort(squared, axis=1)[:, :k]).all()


@patch_small_blocks
@settings(deadline=None, database=None)
@given(labelled_points, labelled_points, radii)
def test_nearest_with_other_label(left, right, radius):
    (probes, own), (points, labels) = split(left), split(right)
    squared = pairwise_squared_distances(probes, points)
    squared[(own[:, None] == labels) | (squared > radius * radius)] = np.inf
    found = blocks.distance_to_other_label(probes, own, points, labels, radius)
    assert (found == np.sqrt(squared.min(axis=1))).all()


def test_a_crowd_is_mostly_counted_in_bulk():
    crowd = np.random.default_rng(0).random((2, 20_000)) * 150
    found = blocks.iter_neighbour_blocks(crowd, crowd, [100.0])
    tested = sum(near.size for *_, near in found if near is not None)
    assert tested < 0.1 * 20_000**2
