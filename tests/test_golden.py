"""Golden tests for the standard reports, using ten fixes and five POIs that cover boundary cases."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows, create_df, collect_rows
from trailgrid.city import CITY_BOX
from trailgrid.model import Box
from trailgrid.plans.popularity import monthly_popularity
from trailgrid.plans.quadrants import (
    get_trajectory_endpoints,
    compute_quadrant_retention,
    build_start_end_pairs,
)
from trailgrid.plans.restaurants import filter_pois_in_box
from trailgrid.plans.traffic import count_trajectories_per_hour

CENTRE = (-322357.0, 4463408.0)
CORNER = (-339220.0, 4444725.0)


@pytest.fixture(scope="module")
def fixes(spark):
    rows = [
        # At the centre, exactly 100 m from it, and exactly on the circle's boundary.
        (1, 10, *CENTRE, "2008-02-04 08:00:00"),
        (1, 10, -322297.0, 4463488.0, "2008-02-04 08:30:00"),
        (1, 10, -320357.0, 4463408.0, "2008-02-04 09:00:00"),
        # Duplicate first fix on the last day of the season; ends on a corner of the city box.
        (2, 20, *CENTRE, "2009-06-30 08:15:00"),
        (2, 20, *CENTRE, "2009-06-30 08:15:00"),
        (2, 20, *CORNER, "2009-07-01 00:00:00"),
        # Single-fix trajectory on a Saturday.
        (3, 30, -322357.0, 4463458.0, "2009-03-07 08:00:00"),
        # Starts between the city's quadrant split point and its geometric centre; ends outside the city.
        (4, 40, -324297.5, 4461397.25, "2012-03-05 10:00:00"),
        (4, 40, -330000.0, 4450000.0, "2012-03-05 11:00:00"),
        (4, 40, -300000.0, 4450000.0, "2012-03-05 12:00:00"),
    ]
    return create_df(
        spark, "fixes", [(*row[:4], datetime.fromisoformat(row[4])) for row in rows]
    )


@pytest.fixture(scope="module")
def pois(spark):
    rows = [
        (1, "amenity=restaurant", *CENTRE),
        (2, "amenity=cafe", *CENTRE),
        (3, "amenity=restaurant", *CORNER),
        (4, "name=Restaurant", -320000.0, 4460000.0),
        (5, "amenity=restaurant", -309374.0, 4460000.0),
    ]
    return create_df(spark, "pois", rows)


def test_restaurant_filter_is_boundary_inclusive_and_case_sensitive(pois):
    assert_same_rows(filter_pois_in_box(pois).select("poi_id"), [(1,), (3,)])


def test_hourly_counts_are_sorted_and_include_mean_of_non_empty_hours(fixes):
    assert collect_rows(count_trajectories_per_hour(fixes)) == [
        (8, 2, 1.5),
        (9, 1, 1.5),
    ]


def test_tied_timestamps_fan_out_quadrant_pairs(fixes):
    assert_same_rows(
        compute_quadrant_retention(build_start_end_pairs(fixes)),
        [(True, 2), (False, 3)],
    )


def test_custom_box_is_split_at_geometric_centre(fixes):
    wider_box = Box(
        CITY_BOX.min_x - 1, CITY_BOX.min_y, CITY_BOX.max_x + 1, CITY_BOX.max_y
    )
    assert_same_rows(
        compute_quadrant_retention(build_start_end_pairs(fixes, wider_box)),
        [(True, 3), (False, 2)],
    )


def test_endpoints_count_each_trajectory_once(fixes):
    assert_same_rows(
        get_trajectory_endpoints(fixes).groupBy("same_quadrant").count(),
        [(True, 2), (False, 2)],
    )


def test_monthly_popularity_sums_colocated_pois(pois, fixes):
    assert_same_rows(
        monthly_popularity(pois, fixes).drop("radius"),
        [
            ("2008", *CENTRE, "02", 4),
            ("2009", *CENTRE, "06", 2),
            ("2009", *CORNER, "07", 1),
        ],
    )
