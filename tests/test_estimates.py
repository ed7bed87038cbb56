"""Test that estimates stay within their stated error bounds."""

import pytest

from tests.support import collect_rows
from trailgrid.plans import estimates
from trailgrid.plans.popularity import POI_RADIUS_SWEEP_SQL
from trailgrid.session import create_local_dataframe


def test_pair_count_estimate_is_accurate_with_extreme_weight_skew(spark):
    probes = [(1000.0 * n, 0.0, 1) for n in range(5000)]
    schema = "x double, y double, weight bigint"
    dfs = (
        create_local_dataframe(spark, rows, schema)
        for rows in (probes, [*probes, (1.0, 1.0, 10**9)])
    )
    [(_, n_pairs)] = collect_rows(
        estimates.estimate_pair_counts(*dfs, [100], sample_size=50)
    )
    assert n_pairs == pytest.approx(10**9, rel=0.05)
