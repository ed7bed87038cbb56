"""Resumable entry point for the five standard reports."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trailgrid import city
from trailgrid.model import Box, Circle, Season, require_positive
from trailgrid.operators.sampling import require_fraction
from trailgrid.plans.hotspots import hotspot_counts, write_hotspot_report
from trailgrid.plans.popularity import (
    POI_MONTHLY_POPULARITY_SQL,
    monthly_popularity,
    write_popularity_report,
)
from trailgrid.plans.quadrants import (
    QUADRANT_RETENTION_SQL,
    compute_quadrant_retention,
    write_quadrant_pairs,
)
from trailgrid.plans.restaurants import RESTAURANTS_IN_BOX_SQL, filter_pois_in_box
from trailgrid.plans.sql_terms import IN_SEASON
from trailgrid.plans.traffic import HOURLY_TRAFFIC_SQL, count_trajectories_per_hour
from trailgrid.session import create_local_dataframe
from trailgrid.sources.csv_files import read_csv, write_poi_files, write_sorted_csv
from trailgrid.sources.folders import exists, publishing
from trailgrid.sources.lines import USABLE_FIX_LINES_SQL, parse_fixes, parse_pois
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table

_RUN_SCHEMA = "report string, n_rows bigint, seconds double, settings string"


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for the standard reports, validated on construction before any job runs."""

    box: Box = city.CITY_BOX
    keyword: str = city.RESTAURANT_KEYWORD
    circle: Circle = city.CITY_CENTRE
    radius: float = city.NEAR_RADIUS
    season: Season = city.HOTSPOT_SEASON
    years: tuple[int, ...] = city.REPORT_YEARS
    fraction: float = city.SAMPLE_FRACTION
    seed: int = city.DEFAULT_SEED
    single_file: bool = True
    both_in_season: bool = False

    def __post_init__(self) -> None:
        require_positive("radius", self.radius)
        require_positive("the number of years", len(self.years))
        require_fraction(self.fraction)


@dataclass
class _ReportInputs:
    """Raw fix and POI lines, each parsed and materialized once on first access."""

    fix_lines: DataFrame
    poi_lines: DataFrame

    @cached_property
    def fixes(self) -> DataFrame:
        return materialize(parse_fixes(self.fix_lines))

    @cached_property
    def pois(self) -> DataFrame:
        return materialize(parse_pois(self.poi_lines))


def _write_restaurants(
    inputs: _ReportInputs, settings: ReportSettings, folder: str
) -> DataFrame:
    return write_poi_files(
        filter_pois_in_box(inputs.pois, settings.box, settings.keyword),
        f"{folder}/rows",
    )


def _write_traffic(
    inputs: _ReportInputs, settings: ReportSettings, folder: str
) -> DataFrame:
    return _write_summary(
        count_trajectories_per_hour(inputs.fixes, settings.circle), f"{folder}/rows"
    )


def _write_quadrants(
    inputs: _ReportInputs, settings: ReportSettings, folder: str
) -> DataFrame:
    pairs = write_quadrant_pairs(inputs.fixes, f"{folder}/pairs", settings.box)
    return _write_summary(compute_quadrant_retention(pairs), f"{folder}/rows")


def _write_hotspots(
    inputs: _ReportInputs, settings: ReportSettings, folder: str
) -> DataFrame:
    sampling_args = settings.fraction, settings.seed
    counts = hotspot_counts(
        inputs.fixes,
        [settings.radius],
        settings.season,
        *sampling_args,
        settings.both_in_season,
    )
    return write_hotspot_report(counts, f"{folder}/rows", settings.single_file)


def _write_popularity(
    inputs: _ReportInputs, settings: ReportSettings, folder: str
) -> DataFrame:
    counts = monthly_popularity(
        inputs.pois, inputs.fixes, [settings.radius], settings.years
    )
    return write_popularity_report(
        counts, f"{folder}/rows", settings.years, settings.single_file
    )


def _write_summary(df: DataFrame, path: str) -> DataFrame:
    write_sorted_csv(df, path, df.columns[:1], single_file=True)
    return read_csv(df.sparkSession, path, df.schema, header=True)


REPORTS: dict[str, Callable[[_ReportInputs, ReportSettings, str], DataFrame]] = {
    "restaurants_in_box": _write_restaurants,
    "hourly_traffic": _write_traffic,
    "quadrant_retention": _write_quadrants,
    "seasonal_hotspots": _write_hotspots,
    "poi_monthly_popularity": _write_popularity,
}


def write_reports(
    fix_lines: DataFrame,
    poi_lines: DataFrame,
    output: str,
    names: Sequence[str] = tuple(REPORTS),
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write the requested reports that do not exist yet and return ``report, n_rows, seconds``.

    ``<output>/<name>`` is published only once the report is complete. Its ``rows`` directory holds
    the CSV files, and ``run`` holds the run metadata: row count, settings and elapsed time
    including the write. Completed reports are skipped. If any of them used different settings,
    ``FileExistsError`` is raised before any report runs.
    """
    if unknown := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"unknown reports {unknown}; choose from {list(REPORTS)}")
    spark = fix_lines.sparkSession
    inputs = _ReportInputs(fix_lines, poi_lines)
    names = list(dict.fromkeys(names))

    def read_runs(reports: Sequence[str]) -> DataFrame:
        return spark.read.schema(_RUN_SCHEMA).json(
            [f"{output}/{name}/run" for name in reports]
        )

    completed = [name for name in names if exists(spark, f"{output}/{name}")]
    conflicts = [
        run.report
        for run in read_runs(completed).collect()
        if run.settings != repr(settings)
    ]
    if conflicts:
        raise FileExistsError(f"{output} holds {conflicts} made with other settings")

    for name in names:
        if name not in completed:
            with publishing(spark, f"{output}/{name}") as folder:
                start_time = time.monotonic()
                n_rows = REPORTS[name](inputs, settings, folder).count()
                run = (name, n_rows, time.monotonic() - start_time, repr(settings))
                create_local_dataframe(spark, [run], _RUN_SCHEMA).write.json(
                    f"{folder}/run"
                )
    return read_runs(names).drop("settings")


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Sequence[str] = tuple(REPORTS),
    settings: ReportSettings = ReportSettings(fraction=1.0),
) -> DataFrame:
    """Run the standard reports on the raw lines (unsampled by default) and return row counts."""
    lines = (read_table(spark, data_dir, name) for name in ("fix_lines", "poi_lines"))
    runs = write_reports(
        *lines, output or scratch_path(spark, "reports"), names, settings
    )
    return runs.select("report", "n_rows")


RUN_REPORTS_SQL = f"""
SELECT 'restaurants_in_box' AS report, count(*) AS n_rows FROM ({RESTAURANTS_IN_BOX_SQL})
UNION ALL SELECT 'hourly_traffic', count(*) FROM ({HOURLY_TRAFFIC_SQL})
UNION ALL SELECT 'quadrant_retention', count(*) FROM ({QUADRANT_RETENTION_SQL})
UNION ALL SELECT 'poi_monthly_popularity', count(*) FROM ({POI_MONTHLY_POPULARITY_SQL})
UNION ALL SELECT 'seasonal_hotspots', count(DISTINCT (x, y))
          FROM ({USABLE_FIX_LINES_SQL}) WHERE {IN_SEASON}
"""
