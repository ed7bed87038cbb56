"""Ingest raw lines into typed tables, and export the tables as CSV."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.model import FIX_COLUMNS, POI_COLUMNS
from trailgrid.sources.csv_files import write_fix_files, write_poi_files
from trailgrid.sources.folders import publishing
from trailgrid.sources.lines import (
    PARSED_FIX_LINES_SQL,
    PARSED_POI_LINES_SQL,
    USABLE_FIX_LINES_SQL,
    USABLE_POI_LINES_SQL,
    classify_fix_lines,
    classify_poi_lines,
    is_accepted,
    rejected,
)
from trailgrid.sources.scratch import scratch_path
from trailgrid.sources.tables import read_table


class IngestError(ValueError):
    """Raised when a load fails validation; no output is published."""


def load_lines(
    lines: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Split raw lines into accepted and quarantined rows in one pass; return both in one DataFrame.

    Parsed values are written to ``<output>/verdict=accepted``, and the text and status of invalid
    lines to ``<output>/verdict=rejected``. The output is published only if the row count matches
    the input and, with ``strict``, only if no line was rejected.
    """
    spark = lines.sparkSession
    classified_lines = classify(lines).withColumns(
        {
            "line": F.when(~is_accepted(), F.col("line")),
            "verdict": F.when(is_accepted(), "accepted").otherwise("rejected"),
        }
    )
    with publishing(spark, output) as staging_dir:
        classified_lines.write.partitionBy("verdict").parquet(staging_dir)
        staged_lines = spark.read.schema(classified_lines.schema).parquet(staging_dir)
        counts = dict(staged_lines.groupBy("verdict").count().collect())
        n_lines = lines.count()
        if sum(counts.values()) != n_lines:
            raise IngestError(f"{n_lines} lines were read, but {counts} written")
        if strict and "rejected" in counts:
            example = rejected(staged_lines).first()
            raise IngestError(
                f"{counts['rejected']} of {n_lines} lines are unusable, "
                f"such as {example.line!r} ({example.status})"
            )
    return spark.read.schema(classified_lines.schema).parquet(output)


def ingest_fix_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the raw fix lines and return each line's status and parsed values."""
    lines = read_table(spark, data_dir, "fix_lines")
    loaded = load_lines(
        lines, classify_fix_lines, output or scratch_path(spark, "fixes"), strict
    )
    return loaded.select("line_id", "status", *FIX_COLUMNS)


FIX_LINE_STATUS_SQL = f"""
SELECT line_id,
       CASE WHEN NOT l.well_formed THEN 'bad_shape'
            WHEN l.id IS NULL OR l.oid IS NULL THEN 'bad_id'
            WHEN l.x IS NULL OR l.y IS NULL THEN 'bad_position'
            WHEN l.ts IS NULL THEN 'no_time' ELSE 'ok' END AS status,
       u.id, u.oid, u.x, u.y, u.ts
FROM ({PARSED_FIX_LINES_SQL}) l LEFT JOIN ({USABLE_FIX_LINES_SQL}) u USING (line_id)
"""


def ingest_poi_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the raw POI lines and return each line's status and parsed values."""
    lines = read_table(spark, data_dir, "poi_lines")
    loaded = load_lines(
        lines, classify_poi_lines, output or scratch_path(spark, "pois"), strict
    )
    return loaded.select("line_id", "status", *POI_COLUMNS)


POI_LINE_STATUS_SQL = f"""
SELECT line_id,
       CASE WHEN NOT l.well_formed THEN 'bad_shape'
            WHEN l.poi_id IS NULL THEN 'bad_id'
            WHEN l.x IS NULL OR l.y IS NULL THEN 'bad_position' ELSE 'ok' END AS status,
       u.poi_id, u.tags, u.x, u.y
FROM ({PARSED_POI_LINES_SQL}) l LEFT JOIN ({USABLE_POI_LINES_SQL}) u USING (line_id)
"""


def export_fixes_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all fixes as headerless CSV ``id,oid,x,y,time``, and read them back."""
    return write_fix_files(
        read_table(spark, data_dir, "fixes"), output or scratch_path(spark, "fixes")
    )


EXPORTED_FIXES_SQL = "SELECT id, oid, x, y, ts FROM fixes"


def export_pois_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all POIs as headerless CSV ``poi_id,tags,x,y``, and read them back."""
    return write_poi_files(
        read_table(spark, data_dir, "pois"), output or scratch_path(spark, "pois")
    )


EXPORTED_POIS_SQL = "SELECT poi_id, nullif(tags, '') AS tags, x, y FROM pois"
