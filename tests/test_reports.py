"""Tests for report output files, restart behaviour and the CLI."""

import csv
import json

import pytest

from tests.support import assert_matches_sql, read_csv_lines, run_duckdb_query
from trailgrid import cli
from trailgrid.plans import radius_study, reports
from trailgrid.plans.popularity import poi_monthly_popularity, poi_radius_sweep
from trailgrid.plans.reports import (
    RUN_REPORTS_SQL,
    ReportSettings,
    run_reports,
    write_reports,
)
from trailgrid.sources.tables import read_table


def assert_sorted_by_count_desc(directory, header):
    lines = read_csv_lines(directory)
    assert lines[0] == header
    counts = [
        int(record[-1])
        for record in csv.reader(line for line in lines if line != header)
    ]
    assert counts == sorted(counts, reverse=True)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_popularity_report_writes_one_sorted_file_per_year(
    spark, request, data, tmp_path
):
    poi_monthly_popularity(spark, request.getfixturevalue(data), f"{tmp_path}/report")
    for year in (2008, 2009):
        assert len(list((tmp_path / f"report/year={year}").glob("*.csv"))) == 1
        assert_sorted_by_count_desc(tmp_path / f"report/year={year}", "x,y,month,n")


def test_resumed_study_does_not_rewrite_completed_reports(
    spark, awkward_data, tmp_path, monkeypatch
):
    def run_study():
        return radius_study.run_radius_study(
            spark, awkward_data, str(tmp_path), ["hotspots"], [100, 300]
        )

    original_write_text = radius_study.write_text

    def fail_on_second_report(*args):
        if (tmp_path / "hotspots/radius=100").exists():
            raise InterruptedError
        original_write_text(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(radius_study, "write_text", fail_on_second_report)
        run_study()
    assert [path.name for path in (tmp_path / "hotspots").iterdir()] == ["radius=100"]
    mtimes_before_resume = get_file_mtimes(tmp_path)
    report_filter = "report = 'hotspots' AND radius IN (100, 300)"
    assert_matches_sql(
        run_study(),
        awkward_data,
        f"FROM ({radius_study.RADIUS_STUDY_SQL}) WHERE {report_filter}",
    )
    assert mtimes_before_resume.items() < get_file_mtimes(tmp_path).items()
    assert_sorted_by_count_desc(tmp_path / "hotspots/radius=300/rows", "x,y,n")


def test_invalid_arguments_fail_fast(tmp_path):
    with pytest.raises(ValueError, match="unknown reports"):
        write_reports(None, None, str(tmp_path), ["hourly_traffic", "daily_traffic"])
    for invalid_kwargs in (
        {"radius": 0},
        {"radius": float("nan")},
        {"fraction": 1.5},
        {"years": ()},
    ):
        with pytest.raises(ValueError):
            ReportSettings(**invalid_kwargs)


@pytest.fixture
def csv_options(small_data, tmp_path):
    for name in ("fix_lines", "poi_lines"):
        lines = run_duckdb_query(
            small_data, f"SELECT line FROM {name} WHERE line IS NOT NULL"
        ).fetchall()
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for (line,) in lines), encoding="utf-8"
        )
    return f"--fixes={tmp_path}/fix_lines", f"--pois={tmp_path}/poi_lines"


def test_cli_study_matches_report_with_both_in_season_flag(
    spark, csv_options, tmp_path
):
    name = "hotspots_both_in_season"
    study_dir = tmp_path / "study"
    cli.main(
        [
            "study",
            *csv_options,
            f"--output={study_dir}",
            "--only",
            name,
            "--radii",
            "50",
            "150",
        ]
    )
    assert (
        json.loads((study_dir / name / "radius=50/run.json").read_text())["seconds"] > 0
    )

    options = [
        "--only=seasonal_hotspots",
        "--both-in-season",
        "--radius=150",
        "--fraction=1",
    ]
    cli.main(["reports", *csv_options, f"--output={tmp_path}/reports", *options])
    report_lines = read_csv_lines(tmp_path / "reports/seasonal_hotspots/rows")
    assert len(report_lines) > 1 and report_lines == read_csv_lines(
        study_dir / name / "radius=150/rows"
    )
    cli.main(["run", "box_range", f"--data={study_dir}/tables"])


@pytest.mark.parametrize(
    ("job", "shape", "condition"),
    [
        (
            "box_range",
            "box=(-330000,0,-32e4,446e4)",
            "x BETWEEN -33e4 AND -32e4 AND y <= 446e4",
        ),
        (
            "tiled_range_scan",
            "box=(-33e4,0,-32e4,9e6)",
            "x BETWEEN -33e4 AND -32e4 AND y < 9e6",
        ),
        (
            "circle_range",
            "circle=(-32e4,446e4,9e3)",
            "(x + 32e4) ** 2 + (y - 446e4) ** 2 <= 81e6",
        ),
    ],
)
def test_cli_accepts_shape_parameter(
    spark, small_data, tmp_path, job, shape, condition
):
    cli.main(
        ["run", job, f"--data={small_data}", f"--save={tmp_path}/found", "--set", shape]
    )
    result_df = spark.read.parquet(f"{tmp_path}/found")
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, small_data, f"FROM fixes WHERE y >= 0 AND {condition}"
    )


def test_cli_commands_end_to_end(spark, small_data, csv_options, tmp_path, capsys):
    fixes_arg, pois_arg = csv_options
    cli.main(
        [
            "reports",
            fixes_arg,
            pois_arg,
            f"--output={tmp_path}/reports",
            "--only",
            "hourly_traffic",
        ]
    )
    assert (
        read_csv_lines(tmp_path / "reports/hourly_traffic/rows")[0] == "hour,n,mean_n"
    )
    cli.main(["tiles", fixes_arg, f"--output={tmp_path}/tiles", "--grid", "2", "3"])
    assert len(read_csv_lines(tmp_path / "tiles/rectangles")) == 6

    run_args = [
        "run",
        "preview_workday_fixes",
        f"--data={small_data}",
        f"--save={tmp_path}/preview",
    ]
    cli.main([*run_args, "--set", "rows=7"])
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 7
    with pytest.raises(SystemExit):
        cli.main([*run_args, "--set", "colour=red"])

    cli.main(["list"])
    assert "stay_points" in capsys.readouterr().out
