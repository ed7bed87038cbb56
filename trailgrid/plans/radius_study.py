"""End-to-end job that measures how the hotspot and POI rankings change with the radius."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import SWEEP_RADII
from trailgrid.plans.hotspots import hotspot_counts, write_hotspot_report
from trailgrid.plans.popularity import monthly_popularity, write_popularity_report
from trailgrid.plans.sql_terms import (
    IN_SEASON,
    ON_REPORT_DAY,
    within_radius_sql,
    squared,
)
from trailgrid.session import create_local_dataframe
from trailgrid.sources.folders import exists, publishing, read_text, write_text
from trailgrid.sources.lines import (
    USABLE_FIX_LINES_SQL,
    USABLE_POI_LINES_SQL,
    parse_fixes,
    parse_pois,
)
from trailgrid.sources.scratch import scratch_path, scratch_scope
from trailgrid.sources.tables import read_table

_RUN_SCHEMA = "report string, radius int, n_rows bigint, n_pairs bigint, max_n bigint, seconds double"


class _RankingSpec(NamedTuple):
    """Callables to materialize counts from POIs, fixes and radii, and write one radius's report."""

    counts: Callable[[DataFrame, DataFrame, Sequence[int]], DataFrame]
    write: Callable[..., DataFrame]


RANKINGS = {
    "hotspots": _RankingSpec(
        lambda _, fixes, radii: hotspot_counts(fixes, radii, stored=True),
        write_hotspot_report,
    ),
    "hotspots_both_in_season": _RankingSpec(
        lambda _, fixes, radii: hotspot_counts(
            fixes, radii, both_in_season=True, stored=True
        ),
        write_hotspot_report,
    ),
    "poi_popularity": _RankingSpec(
        partial(monthly_popularity, stored=True), write_popularity_report
    ),
}


def load_tables(fix_lines: DataFrame, poi_lines: DataFrame, data_dir: str) -> None:
    """Parse valid lines into ``fixes`` and ``pois`` in ``data_dir``, skipping existing tables."""
    spark = fix_lines.sparkSession
    for name, df in (
        ("fixes", parse_fixes(fix_lines)),
        ("pois", parse_pois(poi_lines)),
    ):
        if not exists(spark, f"{data_dir}/{name}.parquet"):
            with publishing(spark, f"{data_dir}/{name}.parquet") as staging_dir:
                df.write.parquet(staging_dir)


def write_radius_study(
    fix_lines: DataFrame,
    poi_lines: DataFrame,
    output: str,
    names: Sequence[str] = tuple(RANKINGS),
    radii: Sequence[int] = SWEEP_RADII,
) -> DataFrame:
    """Write each named ranking for each radius in whole metres, and return size and timing metrics.

    Raw lines are loaded into ``<output>/tables``, which other jobs can use as a data directory.
    A report is published to ``<output>/<name>/radius=<r>`` only when complete, with the sorted CSV
    in ``rows`` and its metrics in ``run.json``; reruns skip it. All missing radii of a ranking
    share one join, so a report's ``seconds`` is an equal share of that join plus its write time.
    """
    if unknown_names := sorted(set(names) - set(RANKINGS)):
        raise ValueError(
            f"unknown reports {unknown_names}; choose from {list(RANKINGS)}"
        )
    if not radii or not all(isinstance(radius, int) and radius > 0 for radius in radii):
        raise ValueError(f"the radii must be positive whole metres, not {radii}")
    spark, radii, runs = fix_lines.sparkSession, sorted(set(radii)), []
    load_tables(fix_lines, poi_lines, f"{output}/tables")
    pois, fixes = (
        read_table(spark, f"{output}/tables", name) for name in ("pois", "fixes")
    )

    for name in dict.fromkeys(names):
        report_dirs = {radius: f"{output}/{name}/radius={radius}" for radius in radii}
        if missing_dirs := {
            r: path for r, path in report_dirs.items() if not exists(spark, path)
        }:
            with scratch_scope(spark):
                _write_ranking(RANKINGS[name], pois, fixes, missing_dirs)
        for radius, path in report_dirs.items():
            metrics = json.loads(read_text(spark, f"{path}/run.json"))
            runs.append((name, radius, *metrics.values()))
    return create_local_dataframe(spark, runs, _RUN_SCHEMA)


def _write_ranking(
    ranking: _RankingSpec, pois: DataFrame, fixes: DataFrame, folders: dict[int, str]
) -> None:
    spark = fixes.sparkSession
    start_time = time.monotonic()
    counts = ranking.counts(pois, fixes, list(folders))
    join_seconds_per_radius = (time.monotonic() - start_time) / len(folders)
    for radius, path in folders.items():
        with publishing(spark, path) as staging_dir:
            start_time = time.monotonic()
            radius_counts = counts.filter(F.col("radius") == radius)
            report = ranking.write(
                radius_counts, f"{staging_dir}/rows", single_file=False
            )
            n_rows, n_pairs, max_n = report.agg(
                F.count("*"), F.sum("n"), F.max("n")
            ).first()
            metrics = {"n_rows": n_rows, "n_pairs": n_pairs or 0, "max_n": max_n or 0}
            metrics["seconds"] = join_seconds_per_radius + time.monotonic() - start_time
            write_text(spark, f"{staging_dir}/run.json", json.dumps(metrics))


def run_radius_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Sequence[str] = tuple(RANKINGS),
    radii: Sequence[int] = SWEEP_RADII,
) -> DataFrame:
    """Load the raw lines and write the hotspot and POI rankings per radius, without sampling."""
    raw_tables = (
        read_table(spark, data_dir, name) for name in ("fix_lines", "poi_lines")
    )
    output = output or scratch_path(spark, "radius_study")
    return write_radius_study(*raw_tables, output, names, radii).drop("seconds")


RADIUS_STUDY_SQL = f"""
WITH f AS MATERIALIZED (
    SELECT DISTINCT id, oid, x, y, ts, {IN_SEASON} AS seasonal, {ON_REPORT_DAY} AS reported
    FROM ({USABLE_FIX_LINES_SQL})),
neighbours AS (
    SELECT a.x, a.y, b.seasonal, {squared("a", "b")} AS squared
    FROM f a JOIN f b ON {within_radius_sql("a", "b", 500)} WHERE a.seasonal),
pairs AS (
    SELECT 'hotspots' AS report, x, y, NULL AS month, squared FROM neighbours
    UNION ALL SELECT 'hotspots_both_in_season', x, y, NULL, squared FROM neighbours WHERE seasonal
    UNION ALL SELECT 'poi_popularity', p.x, p.y, date_trunc('month', ts), {squared("p", "f")}
    FROM (SELECT DISTINCT poi_id, tags, x, y FROM ({USABLE_POI_LINES_SQL})) p
    JOIN f ON {within_radius_sql("p", "f", 500)} WHERE reported),
counts AS (
    SELECT report, radius, x, y, month, count(*) AS n
    FROM pairs JOIN range(100, 501, 100) radii(radius) ON squared <= radius * radius GROUP BY ALL)
SELECT report, radius::INT AS radius, count(n) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_pairs,
       coalesce(max(n), 0) AS max_n
FROM (FROM unnest({list(RANKINGS)}) reports(report), range(100, 501, 100) radii(radius))
LEFT JOIN counts USING (report, radius) GROUP BY report, radius
"""
