"""Run the standard reports on CSV files, or any job on a folder of tables."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trailgrid import city, learning, plans, streaming
from trailgrid.model import Box, Circle, Season
from trailgrid.plans.radius_study import RANKINGS, write_radius_study
from trailgrid.plans.reports import REPORTS, ReportSettings, write_reports
from trailgrid.plans.tiles import write_tile_profile
from trailgrid.sources.lines import read_lines
from trailgrid.sources.scratch import scratch_scope

Job = Callable[..., DataFrame]
Task = Callable[[SparkSession], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a function whose signature starts ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, learning, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == module_info.name and leading_params == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        task = args.prepare(args)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName(f"trailgrid {args.command}").getOrCreate()
    with scratch_scope(spark):
        result = task(spark)
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
        result.show(args.rows, truncate=False)


def _reports(args: argparse.Namespace) -> Task:
    settings = ReportSettings(
        box=Box(*args.box) if args.box else city.CITY_BOX,
        keyword=args.keyword,
        circle=Circle(*args.circle) if args.circle else city.CITY_CENTRE,
        radius=args.radius,
        season=Season(tuple(args.season_years), *args.season_months),
        years=tuple(args.years),
        fraction=args.fraction,
        seed=args.seed,
        single_file=not args.many_files,
        both_in_season=args.both_in_season,
    )
    return lambda spark: write_reports(
        read_lines(spark, args.fixes),
        read_lines(spark, args.pois),
        args.output,
        args.only,
        settings,
    )


def _study(args: argparse.Namespace) -> Task:
    return lambda spark: write_radius_study(
        read_lines(spark, args.fixes),
        read_lines(spark, args.pois),
        args.output,
        args.only,
        args.radii,
    )


def _tiles(args: argparse.Namespace) -> Task:
    return lambda spark: write_tile_profile(
        read_lines(spark, args.fixes), args.output, args.fraction, args.seed, *args.grid
    ).orderBy("tile_id")


def _run(args: argparse.Namespace) -> Task:
    job = discover_jobs().get(args.job)
    if job is None:
        raise ValueError(f"unknown job {args.job!r}; the command 'list' names them all")
    options = dict(args.set)
    signature = inspect.signature(job)
    signature.bind(None, args.data, **options)
    for name, value in options.items():
        default = signature.parameters[name].default
        if isinstance(default, (Box, Circle, Season)) and value is not None:
            options[name] = type(default)(*value)
    return lambda spark: job(spark, args.data, **options)


def _option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as a Python literal or falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    result_options = argparse.ArgumentParser(add_help=False)
    result_options.add_argument(
        "--rows", type=int, default=24, help="rows of the result to show"
    )
    result_options.add_argument(
        "--save", metavar="FOLDER", help="also write the result as Parquet"
    )

    file_options = argparse.ArgumentParser(add_help=False, parents=[result_options])
    file_options.add_argument(
        "--fixes", required=True, help="CSV file or folder: id,oid,x,y,time"
    )
    file_options.add_argument("--output", required=True, metavar="FOLDER")

    fix_and_poi_options = argparse.ArgumentParser(
        add_help=False, parents=[file_options]
    )
    fix_and_poi_options.add_argument(
        "--pois", required=True, help="CSV file or folder: poi_id,tags,x,y"
    )

    sample_options = argparse.ArgumentParser(add_help=False)
    sample_options.add_argument("--fraction", type=float, default=city.SAMPLE_FRACTION)
    sample_options.add_argument("--seed", type=int, default=city.DEFAULT_SEED)

    parser = argparse.ArgumentParser(prog="trailgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs")

    season = city.HOTSPOT_SEASON
    reports_parser = subparsers.add_parser(
        "reports",
        parents=[fix_and_poi_options, sample_options],
        help="the standard reports",
    )
    reports_parser.set_defaults(
        prepare=_reports, season_months=(season.first_month, season.last_month)
    )
    reports_parser.add_argument(
        "--only", nargs="+", choices=REPORTS, default=list(REPORTS)
    )
    reports_parser.add_argument(
        "--box", nargs=4, type=float, metavar=("X0", "Y0", "X1", "Y1")
    )
    reports_parser.add_argument(
        "--circle", nargs=3, type=float, metavar=("X", "Y", "RADIUS")
    )
    reports_parser.add_argument("--keyword", default=city.RESTAURANT_KEYWORD)
    reports_parser.add_argument("--radius", type=float, default=city.NEAR_RADIUS)
    reports_parser.add_argument(
        "--years", nargs="+", type=int, default=city.REPORT_YEARS
    )
    reports_parser.add_argument(
        "--season-years", nargs="+", type=int, default=season.years
    )
    reports_parser.add_argument(
        "--season-months", nargs=2, type=int, metavar=("FIRST", "LAST")
    )
    reports_parser.add_argument(
        "--many-files", action="store_true", help="leave rankings in their parts"
    )
    reports_parser.add_argument(
        "--both-in-season", action="store_true", help="only seasonal neighbours"
    )

    study_parser = subparsers.add_parser(
        "study", parents=[fix_and_poi_options], help="load files, rank for many radii"
    )
    study_parser.set_defaults(prepare=_study)
    study_parser.add_argument(
        "--only", nargs="+", choices=RANKINGS, default=list(RANKINGS)
    )
    study_parser.add_argument("--radii", nargs="+", type=int, default=city.SWEEP_RADII)

    tiles_parser = subparsers.add_parser(
        "tiles",
        parents=[file_options, sample_options],
        help="tile a sample of the fixes",
    )
    tiles_parser.set_defaults(prepare=_tiles)
    tiles_parser.add_argument(
        "--grid", nargs=2, type=int, default=(8, 8), metavar=("COLUMNS", "ROWS")
    )

    run_parser = subparsers.add_parser(
        "run", parents=[result_options], help="run one job on a folder of tables"
    )
    run_parser.set_defaults(prepare=_run)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds <table>.parquet"
    )
    run_parser.add_argument(
        "--set", nargs="+", type=_option, default=[], metavar="NAME=VALUE"
    )
    return parser
