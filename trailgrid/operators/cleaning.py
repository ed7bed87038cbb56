"""Filter invalid rows from the raw tables and deduplicate fixes and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.functions.clock import month_index
from trailgrid.functions.geometry import has_valid_position
from trailgrid.model import FIX_COLUMNS, TRAJECTORY_KEYS
from trailgrid.sources.tables import filter_by_ids


def filter_finite_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows with finite coordinates."""
    return df.filter(has_valid_position())


def filter_timestamped_fixes(fixes: DataFrame) -> DataFrame:
    """Return the fixes with finite coordinates and a non-null timestamp."""
    return filter_finite_coordinates(fixes).filter(F.col("ts").isNotNull())


def deduplicate_fixes(fixes: DataFrame) -> DataFrame:
    """Return the distinct fixes with finite coordinates, including those with a null timestamp."""
    return filter_finite_coordinates(fixes).select(*FIX_COLUMNS).distinct()


def get_track_points(fixes: DataFrame) -> DataFrame:
    """Return the distinct valid fixes that have a timestamp to order them within a trajectory."""
    return deduplicate_fixes(filter_timestamped_fixes(fixes))


def get_track_positions(fixes: DataFrame) -> DataFrame:
    """Return each trajectory's distinct valid positions as ``x, y, id, oid``, ignoring timestamps."""
    return (
        filter_finite_coordinates(fixes).select("x", "y", *TRAJECTORY_KEYS).distinct()
    )


def get_new_fixes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` fixes not in ``stored``. Null timestamps compare equal."""
    matching_fixes = filter_by_ids(stored, incoming, "id")
    return incoming.select(*FIX_COLUMNS).subtract(matching_fixes.select(*FIX_COLUMNS))


def build_time_range_filter(fixes: DataFrame) -> Column:
    """Build a scan predicate that covers every timestamp in ``fixes``, with one range per month."""
    bounds = (agg_fn("ts").cast("string") for agg_fn in (F.min, F.max))
    predicates = [
        (
            F.col("ts").between(
                *(F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
            )
            if min_ts
            else F.col("ts").isNull()
        )
        for _, min_ts, max_ts in fixes.groupBy(month_index()).agg(*bounds).collect()
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else F.lit(False)


def get_poi_locations(pois: DataFrame, keyword: str | None = None) -> DataFrame:
    """Return the distinct ``poi_id, x, y`` of POIs with finite coordinates.

    If ``keyword`` is given, keep only POIs whose tags contain it.
    """
    if keyword is not None:
        pois = pois.filter(F.col("tags").contains(keyword))
    return filter_finite_coordinates(pois).select("poi_id", "x", "y").distinct()


def get_distinct_poi_positions(pois: DataFrame) -> DataFrame:
    """Return the distinct valid ``x, y`` of POIs, which avoids join fan-out from co-located POIs."""
    return filter_finite_coordinates(pois).select("x", "y").distinct()


def aggregate_by_position(df: DataFrame, *by: Column | str) -> DataFrame:
    """Group by position and the ``by`` columns, with the row count as ``weight``.

    A stationary GPS logger or a shopping centre produces many rows at one position.
    Pre-aggregating lets spatial operators process them as a single row.
    """
    return df.groupBy("x", "y", *by).agg(F.count("*").alias("weight"))


DISTINCT_FIXES_SQL = "SELECT DISTINCT * FROM fixes WHERE isfinite(x) AND isfinite(y)"
TRACK_POINTS_SQL = f"{DISTINCT_FIXES_SQL} AND ts IS NOT NULL"
DISTINCT_POIS_SQL = "SELECT DISTINCT * FROM pois WHERE isfinite(x) AND isfinite(y)"
