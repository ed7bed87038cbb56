"""Test that every job handles empty input tables."""

import pytest

from trailgrid.cli import discover_jobs

# These jobs return one row per hour, cell or report regardless of the input.
FIXED_ROW_COUNTS = {
    "estimate_join_size": 10,
    "forecast_city_traffic": 288,
    "hotspot_significance": 4020,
    "run_radius_study": 15,
    "run_reports": 5,
    "workday_traffic_profile": 24,
}


@pytest.mark.parametrize("name", sorted(discover_jobs()))
def test_job_handles_empty_tables(spark, empty_data, name):
    assert len(
        discover_jobs()[name](spark, empty_data).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
