"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from trailgrid.operators.cleaning import TRACK_POINTS_SQL
from trailgrid.sources.ledger import CommitLog
from trailgrid.sources.tables import SCHEMAS

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_POSITION_COLUMNS = {"x": _DOUBLE, "y": _DOUBLE}
COLUMNS = {
    "fixes": {"id": _LONG, "oid": _LONG, **_POSITION_COLUMNS, "ts": _TIME},
    "pois": {"poi_id": _LONG, "tags": _TEXT, **_POSITION_COLUMNS},
    "fix_lines": {"line_id": _LONG, "delivery": pa.int32(), "line": _TEXT},
    "poi_lines": {"line_id": _LONG, "line": _TEXT},
    "trip_labels": {"id": _LONG, "oid": _LONG, "travel_mode": _TEXT},
    "search_boxes": {
        "box_id": _LONG,
        **dict.fromkeys(["min_x", "min_y", "max_x", "max_y"], _DOUBLE),
        **dict.fromkeys(["from_ts", "to_ts"], _TIME),
    },
    "geofences": {
        "fence_id": _LONG,
        "fence_name": _TEXT,
        **_POSITION_COLUMNS,
        "radius": _DOUBLE,
    },
    "districts": {
        "district_id": _LONG,
        "district_name": _TEXT,
        "ring": pa.list_(pa.struct(_POSITION_COLUMNS)),
    },
}

MONDAY = datetime(2008, 2, 4, 8)


def at(seconds: int, start: datetime = MONDAY) -> datetime:
    return start + timedelta(seconds=seconds)


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    ).coalesce(2)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to a data directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return duckdb.from_arrow(connection.sql(sql).to_arrow_table())


def collect_rows(df: DataFrame) -> list[tuple]:
    return duckdb.from_arrow(df.toArrow()).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_numeric = [
            repr(value) for value in row if not isinstance(value, (int, float))
        ]
        numeric = [value for value in row if isinstance(value, (int, float))]
        return non_numeric, [
            (1, 0) if math.isnan(value) else (0, round(value, 6)) for value in numeric
        ]

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(actual, key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(_with_tolerance(value) for value in expected_row)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = duckdb.from_arrow(df.toArrow())
    expected = run_duckdb_query(data_dir, sql)
    assert actual.columns == expected.columns
    assert actual.types == expected.types
    assert_same_rows(actual.fetchall(), expected.fetchall())


def load_trajectories(
    data_dir: str,
) -> dict[tuple[int, int], list[tuple[datetime, float, float]]]:
    """Return each trajectory's valid, deduplicated ``(ts, x, y)`` points in time order."""
    tracks = defaultdict(list)
    for id_, oid, x, y, ts in run_duckdb_query(data_dir, TRACK_POINTS_SQL).fetchall():
        tracks[id_, oid].append((ts, x, y))
    return {key: sorted(track) for key, track in tracks.items()}


def is_near(a: Sequence[float], b: Sequence[float], radius: float) -> bool:
    dx, dy = a[0] - b[0], a[1] - b[1]
    return dx * dx + dy * dy <= radius * radius


def read_csv_lines(directory: Path | str) -> list[str]:
    """Read the lines of all CSV files in a directory, in file name order."""
    files = sorted(Path(directory).glob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()]


@contextmanager
def stopping_before_commit(entry: int, ledger_name: str = "") -> Iterator[None]:
    """Inject a failure just before a commit log entry is committed and expect the block to raise."""
    original_writing = CommitLog.writing

    @contextmanager
    def fail_before_commit(commit_log: CommitLog, number: int) -> Iterator[str]:
        with original_writing(commit_log, number) as entry_dir:
            yield entry_dir
            if number == entry and commit_log.path.endswith(ledger_name):
                raise InterruptedError("stopped on purpose")

    with mock.patch.object(CommitLog, "writing", fail_before_commit):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _with_tolerance(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-11, abs=1e-7, nan_ok=True)
    return value
