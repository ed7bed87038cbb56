"""Tests for POI neighbour scores: aggregated values and intermediate row counts."""

import math
import random
from collections import Counter

import pytest

from trailgrid.learning import recommend
from trailgrid.session import create_local_dataframe


def test_neighbour_scores_are_exact_without_row_explosion(spark, monkeypatch):
    rng = random.Random(1)
    coords = {poi: (rng.uniform(0, 900), rng.uniform(0, 900)) for poi in range(60)}
    visitors = {poi: set(rng.sample(range(400), rng.randint(1, 200))) for poi in coords}
    visits = [(oid, poi) for poi in coords for oid in visitors[poi]]
    expected = Counter()
    for poi, location in coords.items():
        for distance, neighbour in sorted(
            (math.dist(location, coords[p]), p) for p in coords
        )[1:21]:
            smoothed_overlap = len(visitors[poi] & visitors[neighbour]) + 2 * math.exp(
                -distance / 100
            )
            for oid in visitors[poi] - visitors[neighbour]:
                expected[oid, neighbour] += smoothed_overlap / (len(visitors[poi]) + 2)

    def with_row_count_check(func):
        def wrapper(df, *args):
            assert df.count() <= 6 * len(visits)
            return func(df, *args)

        return wrapper

    for name in ("materialize", "map_groups"):
        monkeypatch.setattr(
            recommend, name, with_row_count_check(getattr(recommend, name))
        )
    for name, limit in {
        "BLOCK_POIS": 32,
        "BLOCK_VISITORS": 2000,
        "MAX_VOTES": 5000,
    }.items():
        monkeypatch.setattr(recommend, name, limit)
    items_df = create_local_dataframe(
        spark,
        [(poi, len(visitors[poi]), *coords[poi]) for poi in coords],
        "poi_id bigint, n_visitors bigint, x double, y double",
    )
    visits_df = create_local_dataframe(spark, visits, "oid bigint, poi_id bigint")
    actual = Counter()
    for oid, poi, score in recommend._compute_neighbour_scores(
        visits_df, items_df, 20
    ).collect():
        actual[oid, poi] += score
    assert dict(actual) == pytest.approx(dict(expected), abs=1e-12)
