"""Trajectory-to-POI analysis: visit detection, route proximity and greedy maximum coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.city import NEAR_RADIUS
from trailgrid.functions.clock import period_index, seconds_between
from trailgrid.functions.geometry import (
    bounding_rect,
    point,
    rect_from_columns,
    rect_from_corners,
    within_distance,
)
from trailgrid.model import TRAJECTORY_KEYS, pad_radius, require_positive
from trailgrid.operators.cleaning import (
    DISTINCT_POIS_SQL,
    filter_finite_coordinates,
    get_poi_locations,
    get_distinct_poi_positions,
    get_track_positions,
)
from trailgrid.operators.grid import join_within_radius
from trailgrid.operators.packs import PACK_KEYS, SpatialBitmaskIndex, is_slot_set
from trailgrid.operators.sequence import SEQUENCE_SQL, fixes_in_sequence, in_sequence
from trailgrid.operators.skew import lookup_join
from trailgrid.plans.sql_terms import within_radius_sql
from trailgrid.session import create_local_dataframe, repartition_by_row_count
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table

_POI_LOCATION_COLUMNS = ["poi_x", "poi_y"]


def detect_visits(
    pois: DataFrame,
    fixes: DataFrame,
    radius: float = NEAR_RADIUS,
    min_seconds: int = 300,
) -> DataFrame:
    """Find runs of consecutive fixes within ``radius`` of a POI lasting at least ``min_seconds``.

    Passing traffic is filtered out before the distance join. Each remaining fix carries its
    previous and next positions, so the join output is reduced to the first and last fix of each
    run. These alternate in time order, so each arrival is paired with the next row.
    """
    require_positive("min_seconds", min_seconds)
    poi_locations = get_poi_locations(pois)
    points = (
        fixes_in_sequence(fixes).withColumnRenamed("seq", "fix_no").drop("seq_length")
    )
    points = points.withColumns(
        {name: F.col(name).dropFields("ts") for name in ("previous", "following")}
    )
    points = filter_stay_candidates(materialize(points), 2 * radius, min_seconds)

    def is_within_radius(neighbour_col: str) -> Column:
        return F.coalesce(
            within_distance(point("poi_"), point(f"{neighbour_col}."), radius),
            F.lit(False),
        )

    boundary_fixes = (
        join_within_radius(
            get_distinct_poi_positions(pois), materialize(points), radius, prefix="poi_"
        )
        .filter(is_within_radius("previous") != is_within_radius("following"))
        .withColumn("arrives", is_within_radius("following"))
        .select(
            *_POI_LOCATION_COLUMNS,
            *TRAJECTORY_KEYS,
            "stretch",
            "ts",
            "fix_no",
            "arrives",
        )
        .withColumn("spot_hash", F.xxhash64(*_POI_LOCATION_COLUMNS))
    )
    visits = in_sequence(
        boundary_fixes,
        fixes,
        [*_POI_LOCATION_COLUMNS, "spot_hash", "stretch"],
        ["ts", "fix_no"],
    ).filter(F.col("arrives") & (seconds_between("ts", "following.ts") >= min_seconds))
    return visits.join(
        poi_locations.toDF("poi_id", *_POI_LOCATION_COLUMNS), _POI_LOCATION_COLUMNS
    ).select(
        "poi_id",
        *TRAJECTORY_KEYS,
        F.col("ts").alias("arrive_ts"),
        F.col("following.ts").alias("leave_ts"),
        (F.col("following.fix_no") - F.col("fix_no") + 1).alias("n_fixes"),
    )


def filter_stay_candidates(
    points: DataFrame, diameter: float, seconds: int
) -> DataFrame:
    """Keep the sequenced fixes that could belong to a stay of ``seconds`` within ``diameter``.

    Time is bucketed into periods of ``seconds / 2``. A stay spans at least one full period, and
    each of its fixes lies in or adjacent to such a period. A fix is therefore dropped if the
    trajectory moves too far in its own period and in both adjacent ones. Consecutive retained
    fixes share a ``stretch`` id.
    """
    keys = [*TRAJECTORY_KEYS, "period"]
    period = F.col("period")
    bbox = rect_from_columns()
    points, n_points = (
        points.withColumn("period", period_index(seconds / 2)),
        points.count(),
    )
    exceeds_diameter = F.greatest(
        bbox.max_x - bbox.min_x, bbox.max_y - bbox.min_y
    ) > pad_radius(diameter)
    period_window = Window.partitionBy(*TRAJECTORY_KEYS).orderBy(period)
    period_bounds = points.groupBy(*keys).agg(
        *bounding_rect(rect_from_corners(point(), point("following.")))
    )
    candidate_periods = (
        repartition_by_row_count(period_bounds, TRAJECTORY_KEYS, n_points)
        .withColumn(
            "passes",
            F.count_if(exceeds_diameter).over(period_window.rangeBetween(-1, 1)) == 3,
        )
        .withColumn("stretch", F.count_if("passes").over(period_window))
        .filter(~F.col("passes"))
        .select(*keys, "stretch")
    )
    points, candidate_periods = (
        repartition_by_row_count(df, keys, n_points)
        for df in (points, candidate_periods)
    )
    return points.join(candidate_periods, keys).drop("period")


def poi_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits in which a trajectory stays at a POI for at least five minutes."""
    return detect_visits(
        read_table(spark, data_dir, "pois"), read_table(spark, data_dir, "fixes")
    )


POI_VISITS_SQL = f"""
SELECT poi_id, id, oid, min(ts) AS arrive_ts, max(ts) AS leave_ts, count(*) AS n_fixes
FROM (SELECT poi_id, id, oid, ts,
             seq - row_number() OVER (PARTITION BY poi_id, id, oid ORDER BY seq) AS spell
      FROM ({DISTINCT_POIS_SQL}) p JOIN ({SEQUENCE_SQL}) f ON {within_radius_sql("p", "f")})
GROUP BY poi_id, id, oid, spell HAVING date_diff('second', min(ts), max(ts)) >= 300
"""


def passing_trajectories(
    pois: DataFrame,
    fixes: DataFrame,
    radius: float = NEAR_RADIUS,
    max_segment_length: float = 2000.0,
) -> DataFrame:
    """Count the trajectories whose route comes within ``radius`` of each POI.

    Routes are linearly interpolated between consecutive fixes at most ``max_segment_length`` apart.
    ``n_between`` counts the passing trajectories that have no recorded fix within the radius.
    """
    is_valid_segment = within_distance(point("following."), point(), max_segment_length)
    end_cols = (
        F.when(is_valid_segment, F.col("following")[axis])
        .otherwise(F.col(axis))
        .alias(f"end_{axis}")
        for axis in "xy"
    )
    segments = materialize(
        fixes_in_sequence(fixes)
        .select(*TRAJECTORY_KEYS, "x", "y", *end_cols)
        .distinct()
    )
    poi_index = SpatialBitmaskIndex(get_distinct_poi_positions(pois), radius)
    trajectory_masks = (
        poi_index.along(segments)
        .groupBy(*PACK_KEYS, *TRAJECTORY_KEYS)
        .agg(
            F.bit_or("mask").alias("by_route"),
            F.bit_or(F.when(F.col("near_start"), F.col("mask")).otherwise(0)).alias(
                "by_fix"
            ),
        )
    )
    trajectory_masks = materialize(trajectory_masks.drop(*TRAJECTORY_KEYS))

    def count_by_mask(mask: Column, output_col: str) -> DataFrame:
        return trajectory_masks.groupBy(*PACK_KEYS, mask.alias("mask")).agg(
            F.count("*").alias(output_col)
        )

    route_mask = F.col("by_route")
    fix_mask = F.col("by_fix")
    location_counts = poi_index.totals(
        count_by_mask(route_mask, "n_passing"),
        count_by_mask(route_mask.bitwiseXOR(fix_mask), "n_between"),
    )
    return get_poi_locations(pois).join(location_counts, ["x", "y"]).drop("x", "y")


def pois_along_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trajectories that pass each POI, including between consecutive fixes."""
    pois = read_table(spark, data_dir, "pois")
    fixes = read_table(spark, data_dir, "fixes")
    return passing_trajectories(pois, fixes)


POIS_ALONG_ROUTES_SQL = f"""
WITH segments AS (
    SELECT id, oid, x, y,
           if(metres <= 2000, next_x - x, 0) AS sx, if(metres <= 2000, next_y - y, 0) AS sy
    FROM ({SEQUENCE_SQL})),
offsets AS (
    SELECT poi_id, id, oid, sx, sy, p.x - s.x AS dx, p.y - s.y AS dy,
           least(1, greatest(0, (dx * sx + dy * sy) / nullif(sx * sx + sy * sy, 0))) AS t
    FROM segments s JOIN ({DISTINCT_POIS_SQL}) p
      ON p.x BETWEEN s.x - abs(sx) - 101 AND s.x + abs(sx) + 101)
SELECT poi_id, count(DISTINCT (id, oid)) AS n_passing,
       n_passing - count(DISTINCT (id, oid)) FILTER (dx * dx + dy * dy <= 10000) AS n_between
FROM offsets WHERE (dx - t * sx) * (dx - t * sx) + (dy - t * sy) * (dy - t * sy) <= 10000
GROUP BY poi_id
"""


def greedy_coverage(
    pois: DataFrame, fixes: DataFrame, max_pois: int = 10, radius: float = NEAR_RADIUS
) -> DataFrame:
    """Greedily select up to ``max_pois`` POIs, each near the most uncovered trajectories.

    Ties are broken by the smallest id. Selection stops early when no POI adds coverage.
    """
    candidates = (
        filter_finite_coordinates(pois)
        .groupBy("x", "y")
        .agg(F.min("poi_id").alias("poi_id"))
    )
    poi_index = SpatialBitmaskIndex(candidates, radius)
    coverage = materialize(
        poi_index.reached_by(materialize(get_track_positions(fixes)), TRAJECTORY_KEYS)
    )

    def compute_gain_deltas(masks: DataFrame, sign: int) -> DataFrame:
        mask_counts = masks.groupBy(*PACK_KEYS, "mask").agg(
            (F.count("*") * sign).alias("gain")
        )
        return materialize(
            poi_index.totals(materialize(mask_counts)).select("poi_id", "gain")
        )

    def get_covered_trajectories(slot_filter: Column) -> DataFrame:
        return coverage.filter(slot_filter).select(*TRAJECTORY_KEYS)

    # A POI's marginal gain is its total coverage minus the trajectories already covered. Each
    # selection covers few new ones, so a lookup join finds them without shuffling the coverage.
    gain_deltas = compute_gain_deltas(coverage, 1)
    selections = []
    is_selected = F.lit(False)
    n_covered = 0
    while len(selections) < max_pois:
        gains = gain_deltas.groupBy("poi_id").agg(F.sum("gain").alias("gain"))
        best = gains.orderBy(F.desc("gain"), "poi_id").first()
        if best is None or not best.gain:
            break
        n_covered += best.gain
        selections.append((len(selections) + 1, best.poi_id, best.gain, n_covered))
        if len(selections) < max_pois:
            is_best = is_slot_set(
                poi_index.slots.filter(F.col("poi_id") == best.poi_id).first()
            )
            newly_covered = materialize(
                get_covered_trajectories(is_best).subtract(
                    get_covered_trajectories(is_selected)
                )
            )
            gain_deltas = gain_deltas.union(
                compute_gain_deltas(
                    lookup_join(coverage, newly_covered, TRAJECTORY_KEYS), -1
                )
            )
            is_selected |= is_best
    schema = "pick_no int, poi_id bigint, n_new bigint, n_covered bigint"
    return create_local_dataframe(pois.sparkSession, selections, schema)


def best_coverage_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten POIs that together cover as many trajectories as possible."""
    return greedy_coverage(
        read_table(spark, data_dir, "pois"), read_table(spark, data_dir, "fixes")
    )
