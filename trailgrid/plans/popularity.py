"""POI popularity, measured by the number of nearby workday fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import NEAR_RADIUS, REPORT_YEARS, SWEEP_RADII
from trailgrid.functions.clock import (
    month_label,
    month_start,
    is_workday_in_years,
    year_label,
)
from trailgrid.model import POI_COLUMNS
from trailgrid.operators.cleaning import (
    DISTINCT_FIXES_SQL,
    DISTINCT_POIS_SQL,
    deduplicate_fixes,
    filter_finite_coordinates,
    get_poi_locations,
    get_distinct_poi_positions,
    aggregate_by_position,
)
from trailgrid.operators.neighbourhood import (
    sum_weights_within_radius,
    sum_weights_within_radii,
)
from trailgrid.operators.packs import SpatialBitmaskIndex, count_distinct_labels
from trailgrid.operators.ranking import top_k_per_group
from trailgrid.plans.sql_terms import ON_REPORT_DAY, within_radius_sql, squared
from trailgrid.sources.csv_files import read_csv, write_sorted_csv
from trailgrid.sources.folders import publishing
from trailgrid.sources.lines import (
    USABLE_FIX_LINES_SQL,
    USABLE_POI_LINES_SQL,
    parse_fixes,
    parse_pois,
)
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table

_REPORT_FIXES_SQL = f"{DISTINCT_FIXES_SQL} AND {ON_REPORT_DAY}"


def count_fixes_near_pois(
    pois: DataFrame, fixes: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count fixes near each POI position as ``x, y, <by>, nearby``; expects valid coordinates."""
    fix_positions = materialize(aggregate_by_position(fixes, *by))
    return sum_weights_within_radius(
        get_distinct_poi_positions(pois), fix_positions, radius, by=by
    )


def monthly_popularity(
    pois: DataFrame,
    fixes: DataFrame,
    radii: Sequence[float] = (NEAR_RADIUS,),
    years: Sequence[int] = REPORT_YEARS,
    stored: bool = False,
) -> DataFrame:
    """Count distinct (POI, workday fix) pairs per radius as ``radius, year, x, y, month, n``.

    Counts for POIs at the same position are summed, and months without visits are omitted.
    If ``stored`` is true, the counts are materialized eagerly so they can be read per radius.
    """
    poi_positions = materialize(
        aggregate_by_position(
            filter_finite_coordinates(pois).select(*POI_COLUMNS).distinct()
        )
    )
    fix_positions = materialize(
        aggregate_by_position(
            _filter_report_fixes(fixes, years), month_start().alias("day")
        )
    )
    return sum_weights_within_radii(
        poi_positions, fix_positions, radii, by=["day"], stored=stored
    ).select(
        "radius",
        year_label("day").alias("year"),
        "x",
        "y",
        month_label("day").alias("month"),
        (F.col("weight") * F.col("nearby")).alias("n"),
    )


def write_popularity_report(
    counts: DataFrame,
    output: str,
    years: Sequence[int] = REPORT_YEARS,
    single_file: bool = True,
) -> DataFrame:
    """Write ``x,y,month,n`` for one radius as CSV partitioned by year, and read it back."""
    report = counts.drop("radius")
    partitions = _year_partitions(years)
    with publishing(report.sparkSession, output) as staging_dir:
        write_sorted_csv(
            report,
            staging_dir,
            _popularity_sort_order(),
            folders=partitions,
            single_file=single_file,
        )
    return read_csv(report.sparkSession, output, report.schema, header=True).select(
        *report.columns
    )


def poi_monthly_popularity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = NEAR_RADIUS,
) -> DataFrame:
    """Parse raw POI and fix lines, rank POI positions by month and write a CSV report per year."""
    pois = parse_pois(read_table(spark, data_dir, "poi_lines"))
    fixes = parse_fixes(read_table(spark, data_dir, "fix_lines"))
    counts = monthly_popularity(pois, fixes, [radius])
    return write_popularity_report(counts, output or scratch_path(spark, "popularity"))


POI_MONTHLY_POPULARITY_SQL = f"""
SELECT strftime(ts, '%Y') AS year, p.x, p.y, strftime(ts, '%m') AS month, count(*) AS n
FROM (SELECT DISTINCT poi_id, tags, x, y FROM ({USABLE_POI_LINES_SQL})) p
JOIN (SELECT DISTINCT id, oid, x, y, ts FROM ({USABLE_FIX_LINES_SQL}) WHERE {ON_REPORT_DAY}) f
  ON {within_radius_sql("p", "f")} GROUP BY ALL
"""


def poi_radius_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radii: Sequence[float] = SWEEP_RADII,
) -> DataFrame:
    """Compute popularity for all radii in one join and write CSV partitioned by radius and year."""
    pois = read_table(spark, data_dir, "pois")
    fixes = read_table(spark, data_dir, "fixes")
    output = output or scratch_path(spark, "popularity_sweep")
    with publishing(spark, output) as staging_dir:
        counts = monthly_popularity(pois, fixes, radii)
        partitions = {"radius": radii, **_year_partitions(REPORT_YEARS)}
        write_sorted_csv(
            counts, staging_dir, _popularity_sort_order(), folders=partitions
        )
    return read_csv(spark, output, counts.schema, header=True).select(*counts.columns)


POI_RADIUS_SWEEP_SQL = f"""
SELECT radius::INT AS radius, strftime(ts, '%Y') AS year, x, y, strftime(ts, '%m') AS month,
       count(*) AS n
FROM (SELECT p.x, p.y, ts, {squared("p", "f")} AS squared
      FROM ({DISTINCT_POIS_SQL}) p JOIN ({_REPORT_FIXES_SQL}) f ON {within_radius_sql("p", "f", 500)})
JOIN range(100, 501, 100) radii(radius) ON squared <= radius * radius GROUP BY ALL
"""


def rank_pois_by_visitors(
    pois: DataFrame,
    fixes: DataFrame,
    k: int = 10,
    radius: float = NEAR_RADIUS,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Return the top ``k`` POIs per month, ranked by distinct workday visitors, then fix count."""
    month = month_start().alias("month")
    fix_positions = materialize(
        aggregate_by_position(_filter_report_fixes(fixes, years), month, "oid")
    )
    spatial_index = SpatialBitmaskIndex(get_distinct_poi_positions(pois), radius)
    matches = spatial_index.reached_by(fix_positions, ["month", "oid"])
    visitor_counts = count_distinct_labels(matches, ["oid"], "n_visitors", by=["month"])
    fix_counts = sum_weights_within_radius(
        get_distinct_poi_positions(pois), fix_positions, radius, by=["month"]
    )
    position_stats = spatial_index.totals(visitor_counts, by=["month"]).join(
        fix_counts.withColumnRenamed("nearby", "n_fixes"), ["x", "y", "month"]
    )
    sort_order = [F.desc("n_visitors"), F.desc("n_fixes"), "poi_id"]
    top_pois = top_k_per_group(
        get_poi_locations(pois).join(position_stats, ["x", "y"]),
        ["month"],
        sort_order,
        k,
    )
    return top_pois.select("month", "place", "poi_id", "n_visitors", "n_fixes")


def top_pois_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten POIs with the most workday visitors in each month of the report years."""
    return rank_pois_by_visitors(
        read_table(spark, data_dir, "pois"), read_table(spark, data_dir, "fixes")
    )


TOP_POIS_BY_VISITORS_SQL = f"""
SELECT month, (row_number() OVER w)::INT AS place, poi_id, n_visitors, n_fixes
FROM (SELECT date_trunc('month', ts)::DATE AS month, poi_id, count(DISTINCT oid) AS n_visitors,
             count(*) AS n_fixes
      FROM ({DISTINCT_POIS_SQL}) p JOIN ({_REPORT_FIXES_SQL}) f ON {within_radius_sql("p", "f")} GROUP BY ALL)
WINDOW w AS (PARTITION BY month ORDER BY n_visitors DESC, n_fixes DESC, poi_id) QUALIFY place <= 10
"""


def compare_yearly_popularity(
    pois: DataFrame,
    fixes: DataFrame,
    earlier_year: int,
    later_year: int,
    radius: float = NEAR_RADIUS,
) -> DataFrame:
    """Compare each visited POI's count of nearby workday fixes between two years.

    ``share_ratio`` compares the POI's share of all workday fixes in each year, which normalizes
    for differences in data volume. It is null on division by zero.
    """
    report_fixes = _filter_report_fixes(fixes, (earlier_year, later_year))
    fix_positions = materialize(
        aggregate_by_position(report_fixes, F.year("ts").alias("year"))
    )
    totals_by_year = dict(fix_positions.groupBy("year").sum("weight").collect())
    poi_locations = get_poi_locations(pois)

    def count_for_year(year: int) -> Column:
        return F.sum(F.when(F.col("year") == year, F.col("nearby")).otherwise(0))

    def share_for_year(year: int) -> Column:
        return F.try_divide(count_for_year(year), F.lit(totals_by_year.get(year, 0)))

    position_stats = (
        sum_weights_within_radius(
            get_distinct_poi_positions(pois), fix_positions, radius, by=["year"]
        )
        .groupBy("x", "y")
        .agg(
            count_for_year(earlier_year).alias(f"n_{earlier_year}"),
            count_for_year(later_year).alias(f"n_{later_year}"),
            (count_for_year(later_year) - count_for_year(earlier_year)).alias("n_gain"),
            F.try_divide(
                share_for_year(later_year), share_for_year(earlier_year)
            ).alias("share_ratio"),
        )
    )
    return poi_locations.join(position_stats, ["x", "y"]).drop("x", "y")


def poi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each POI's workday popularity in the two report years."""
    pois = read_table(spark, data_dir, "pois")
    fixes = read_table(spark, data_dir, "fixes")
    return compare_yearly_popularity(pois, fixes, *REPORT_YEARS)


POI_YEAR_OVER_YEAR_SQL = f"""
WITH f AS (SELECT x, y, year(ts) AS year FROM ({_REPORT_FIXES_SQL})),
totals AS (
    SELECT count(*) FILTER (year = 2008) AS t_2008, count(*) FILTER (year = 2009) AS t_2009 FROM f)
SELECT poi_id, n_2008, n_2009, n_2009 - n_2008 AS n_gain,
       (n_2009 / nullif(t_2009, 0)) / (nullif(n_2008, 0) / t_2008) AS share_ratio
FROM (SELECT poi_id, count(*) FILTER (year = 2008) AS n_2008,
             count(*) FILTER (year = 2009) AS n_2009
      FROM ({DISTINCT_POIS_SQL}) p JOIN f ON {within_radius_sql("p", "f")} GROUP BY ALL), totals
"""


def find_unvisited_pois(
    pois: DataFrame,
    fixes: DataFrame,
    radius: float = NEAR_RADIUS,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Return POIs with valid coordinates and no nearby workday fix in ``years``.

    ``seen_otherwise`` indicates whether any other fix is within ``radius``.
    """
    is_report_day = F.coalesce(is_workday_in_years(years), F.lit(False))
    visited_positions = (
        count_fixes_near_pois(
            pois,
            filter_finite_coordinates(fixes).withColumn("reported", is_report_day),
            radius,
            ["reported"],
        )
        .groupBy("x", "y")
        .agg(F.bool_or("reported").alias("reported"))
    )
    return (
        filter_finite_coordinates(pois)
        .distinct()
        .join(visited_positions, ["x", "y"], "left")
        .filter(~F.col("reported").eqNullSafe(True))
        .select(*POI_COLUMNS, F.col("reported").isNotNull().alias("seen_otherwise"))
    )


def unvisited_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the POIs omitted from the popularity report because they have no qualifying visits."""
    return find_unvisited_pois(
        read_table(spark, data_dir, "pois"), read_table(spark, data_dir, "fixes")
    )


UNVISITED_POIS_SQL = f"""
WITH p AS ({DISTINCT_POIS_SQL}),
pairs AS (SELECT poi_id, ts FROM p JOIN ({DISTINCT_FIXES_SQL}) f ON {within_radius_sql("p", "f")})
SELECT *, poi_id IN (SELECT poi_id FROM pairs) AS seen_otherwise
FROM p WHERE poi_id NOT IN (SELECT poi_id FROM pairs WHERE {ON_REPORT_DAY})
"""


def _filter_report_fixes(fixes: DataFrame, years: Sequence[int]) -> DataFrame:
    return deduplicate_fixes(fixes.filter(is_workday_in_years(years)))


def _year_partitions(years: Sequence[int]) -> dict[str, list[str]]:
    return {"year": [f"{year:04d}" for year in years]}


def _popularity_sort_order() -> list[Column]:
    return [F.desc("n"), F.asc("x"), F.asc("y"), F.asc("month")]
