"""Approximate queries with a known error, for data where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import (
    DEFAULT_SEED,
    HOTSPOT_SEASON,
    NEAR_RADIUS,
    REPORT_YEARS,
    SWEEP_RADII,
)
from trailgrid.functions.clock import (
    in_season,
    is_workday,
    is_workday_in_years,
    year_label,
)
from trailgrid.functions.geometry import cell
from trailgrid.model import TRAJECTORY_KEYS, Season, require_positive
from trailgrid.operators.cleaning import (
    deduplicate_fixes,
    get_poi_locations,
    filter_timestamped_fixes,
    aggregate_by_position,
)
from trailgrid.operators.grid import prefilter_near_probes
from trailgrid.operators.neighbourhood import (
    sum_weights_within_radius,
    sum_weights_within_radii,
    add_weight_upper_bound,
)
from trailgrid.operators.sampling import uniform_draw
from trailgrid.operators.sequence import compute_steps
from trailgrid.plans.hotspots import seasonal_positions
from trailgrid.plans.traffic import MAX_STEP_SECONDS
from trailgrid.sources.folders import publishing
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most the inverse of this value.
_QUANTILE_ACCURACY = 2000


def estimate_neighbour_counts(
    fixes: DataFrame,
    radius: float = NEAR_RADIUS,
    slack: float = 10.0,
    season: Season = HOTSPOT_SEASON,
) -> DataFrame:
    """Estimate neighbours per seasonal position, between the exact counts at ``radius +- slack``.

    Both sides of the join are snapped to a lattice, each moving by less than half of ``slack``. A
    circle contains a fixed number of lattice points, so the cost is bounded regardless of density.
    """
    require_positive("slack", slack)
    spacing = 0.7 * slack
    probes, points = seasonal_positions(fixes, season)
    lattice_cols = [
        index.cast("double").alias(axis) for index, axis in zip(cell(spacing), "xy")
    ]
    lattice = materialize(
        points.groupBy(*lattice_cols).agg(F.sum("weight").alias("weight"))
    )
    counts = sum_weights_within_radius(
        probes.select(*lattice_cols).distinct(), lattice, radius / spacing
    )
    counts = counts.select(
        F.struct("x", "y").alias("node"), F.col("nearby").alias("n_near")
    )
    return (
        probes.withColumn("node", F.struct(*lattice_cols))
        .join(counts, "node")
        .drop("node")
    )


def approx_hotspot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fix count within 100 m of each seasonal position, with a 10 m tolerance."""
    return estimate_neighbour_counts(read_table(spark, data_dir, "fixes"))


def estimate_pair_counts(
    probes: DataFrame,
    points: DataFrame,
    radii: Sequence[float],
    sample_size: int = 4000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate ``n_pairs`` per ``radius`` for a distance join of two ``x, y, weight`` tables.

    About ``sample_size`` probes are counted exactly and weighted by their inverse inclusion
    probability (Horvitz and Thompson, 1952). The probability is based on an upper bound on a
    probe's pair count, so the few probes that dominate the join are always sampled.
    """
    bound_radii = {"tight": min(radii), "wide": max(radii)}
    for name, radius in bound_radii.items():
        probes = add_weight_upper_bound(probes, points, radius, name)
    probes = materialize(probes)

    weight = F.col("weight").cast("double")
    totals = probes.agg(
        *(F.sum(weight * F.col(name)).alias(name) for name in bound_radii)
    ).first()
    pair_fraction = sum(
        weight * F.col(name) / (totals[name] or 1.0) for name in bound_radii
    ) / len(bound_radii)
    inclusion_prob = F.least(pair_fraction * sample_size, F.lit(1.0))
    sample = probes.filter(uniform_draw(["x", "y"], seed) < inclusion_prob)
    sample = sample.select("x", "y", (weight / inclusion_prob).alias("scale"))
    counts = sum_weights_within_radii(
        sample, prefilter_near_probes(points, sample, max(radii)), radii
    )

    all_radii = probes.sparkSession.range(1).select(
        F.explode(F.lit(list(radii))).alias("radius")
    )
    n_pairs = F.round(F.coalesce(F.sum(F.col("scale") * F.col("nearby")), F.lit(0.0)))
    return (
        counts.unionByName(all_radii, allowMissingColumns=True)
        .groupBy("radius")
        .agg(n_pairs.cast("long").alias("n_pairs"))
    )


def estimate_join_size(
    spark: SparkSession, data_dir: str, radii: Sequence[float] = SWEEP_RADII
) -> DataFrame:
    """Estimate the join cardinality per radius of the two radius sweeps without running them."""
    fixes = read_table(spark, data_dir, "fixes")
    pois = read_table(spark, data_dir, "pois")
    positions = materialize(
        deduplicate_fixes(fixes)
        .groupBy("x", "y")
        .agg(
            F.count("*").alias("anytime"),
            F.count_if(in_season(HOTSPOT_SEASON)).alias("seasonal"),
            F.count_if(is_workday_in_years(REPORT_YEARS)).alias("reported"),
        )
    )

    def weight_by(count_col: str) -> DataFrame:
        return positions.filter(F.col(count_col) > 0).select(
            "x", "y", F.col(count_col).alias("weight")
        )

    hotspot_pairs = estimate_pair_counts(
        weight_by("seasonal"), weight_by("anytime"), radii
    )
    poi_pairs = estimate_pair_counts(
        aggregate_by_position(get_poi_locations(pois)), weight_by("reported"), radii
    )
    return hotspot_pairs.select(F.lit("hotspots").alias("report"), "*").union(
        poi_pairs.select(F.lit("poi_popularity"), "*")
    )


def build_yearly_sketches(fixes: DataFrame, cell_size: float = 1000.0) -> DataFrame:
    """Build fix counts and HyperLogLog sketches of objects and trajectories per cell and year."""
    return (
        filter_timestamped_fixes(fixes)
        .groupBy(*cell(cell_size), year_label().alias("year_label"), *TRAJECTORY_KEYS)
        .count()
        .groupBy("cell_x", "cell_y", "year_label")
        .agg(
            F.sum("count").alias("n_rows"),
            F.hll_sketch_agg("oid", _SKETCH_BITS).alias("objects"),
            F.hll_sketch_agg(F.xxhash64(*TRAJECTORY_KEYS), _SKETCH_BITS).alias(
                "trajectories"
            ),
        )
    )


def estimate_visitors_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge :func:`build_yearly_sketches` rows by ``period``, an expression over ``year_label``."""
    return (
        sketches.withColumn("year_label", period)
        .groupBy("cell_x", "cell_y", "year_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("objects")).alias("n_objects"),
            F.hll_sketch_estimate(F.hll_union_agg("trajectories")).alias(
                "n_trajectories"
            ),
        )
    )


def approx_cell_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly sketches per 1 km cell, and estimate distinct visitors per year and overall."""
    output = output or scratch_path(spark, "visitor_sketches")
    with publishing(spark, output) as staging_dir:
        build_yearly_sketches(read_table(spark, data_dir, "fixes")).write.parquet(
            staging_dir
        )
    return estimate_visitors_by_period(
        spark.read.parquet(output), F.explode(F.array("year_label", F.lit("all")))
    )


def estimate_speed_quantiles(
    fixes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate speed percentiles between consecutive fixes, by hour for workdays and weekends."""
    speed = F.col("metres") / F.col("seconds")
    quantiles = F.percentile_approx(
        speed, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        compute_steps(fixes)
        .filter(F.col("seconds").between(1, MAX_STEP_SECONDS))
        .groupBy(is_workday().alias("is_workday"), F.hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("n_steps"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of speed for each hour of the day."""
    return estimate_speed_quantiles(read_table(spark, data_dir, "fixes"))
