"""Headerless CSV lines of fixes (``id,oid,x,y,time``) and POIs (``poi_id,tags,x,y``).

Lines come from text files or from a table with a ``line`` column, in batch or as a stream. Every
line gets a status, so that a bad one can be dropped, set aside or reported, but never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailgrid.functions.fields import (
    CSV_DIALECT,
    has_field_count,
    is_simple_valid_line,
    parse_field,
)
from trailgrid.functions.geometry import has_valid_position
from trailgrid.model import FIX_COLUMNS, FIX_SCHEMA, POI_COLUMNS, POI_SCHEMA
from trailgrid.session import ensure_min_partitions
from trailgrid.sources.tables import rate_limited_reader


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``line_id, line``. The ids are unique but not ordered."""
    text_df = spark.read.text(path)
    return ensure_min_partitions(
        text_df.select(F.monotonically_increasing_id(), "value").toDF("line_id", "line")
    )


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream the text files arriving in a directory as a single ``line`` column."""
    return rate_limited_reader(spark, **options).text(path).toDF("line")


def is_accepted(need_time: bool = False) -> Column:
    """Check whether a classified line is valid. ``need_time`` also requires a valid timestamp."""
    return F.col("status").isin(["ok"] if need_time else ["ok", "no_time"])


def classify_fix_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed fix columns, which are null for rejected lines.

    The status is the first match among ``bad_shape``, ``bad_id``, ``bad_position``, ``no_time``
    (accepted, with a null ``ts``) and ``ok``.
    """
    has_invalid_id = F.col("id").isNull() | F.col("oid").isNull()
    status = (
        _rejection_reason(has_invalid_id)
        .when(F.col("ts").isNull(), "no_time")
        .otherwise("ok")
    )
    return _classify_lines(lines, FIX_SCHEMA, status)


def classify_poi_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed POI columns, which are null for rejected lines.

    The status is the first match among ``bad_shape``, ``bad_id``, ``bad_position`` and ``ok``.
    """
    return _classify_lines(
        lines, POI_SCHEMA, _rejection_reason(F.col("poi_id").isNull()).otherwise("ok")
    )


def accepted(classified: DataFrame, need_time: bool = False) -> DataFrame:
    """Return the valid records, without their raw text and status."""
    return classified.filter(is_accepted(need_time)).drop("line", "status")


def rejected(classified: DataFrame, need_time: bool = False) -> DataFrame:
    """Return the invalid lines, with their raw text and status."""
    return classified.filter(~is_accepted(need_time)).drop(*FIX_COLUMNS, *POI_COLUMNS)


def parse_fixes(lines: DataFrame) -> DataFrame:
    """Parse valid lines into fixes. Every fix has a position; invalid timestamps become null."""
    return accepted(classify_fix_lines(lines.select("line")))


def parse_pois(lines: DataFrame) -> DataFrame:
    """Parse valid lines into POIs. Every POI has a position."""
    return accepted(classify_poi_lines(lines.select("line")))


def _rejection_reason(has_invalid_id: Column) -> Column:
    return (
        F.when(~F.col("well_formed"), "bad_shape")
        .when(has_invalid_id, "bad_id")
        .when(~F.coalesce(has_valid_position(), F.lit(False)), "bad_position")
    )


def _classify_lines(lines: DataFrame, schema: StructType, status: Column) -> DataFrame:
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    line, is_simple = F.col("line"), F.col("plain")
    tokenized = lines.withColumns(
        {
            "fields": F.from_csv(line, string_schema, CSV_DIALECT),
            "plain": is_simple_valid_line(line, schema),
        }
    )
    values = F.struct(
        (is_simple | has_field_count(line, len(schema))).alias("well_formed"),
        *(
            parse_field(F.col("fields")[f.name], f.dataType, is_simple).alias(f.name)
            for f in schema
        ),
    )
    # Generators block predicate pushdown. With a projection, each filter would re-parse the line.
    parsed = tokenized.select(*lines.columns, F.inline(F.array(values)))
    classified = parsed.withColumn("status", F.explode(F.array(status)))
    return classified.select(
        *lines.columns,
        "status",
        *(F.when(is_accepted(), F.col(name)).alias(name) for name in schema.names),
    )


def _fields_sql(table_name: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",][^,]*|)'
    return f"""
    SELECT *, CASE WHEN regexp_full_match(line, '{field_pattern}(,{field_pattern})*') THEN list_transform(
        regexp_extract_all(line || ',', '{field_pattern},', 1),
        lambda s: CASE WHEN s LIKE '"%' THEN replace(s[2:-2], '""', '"') ELSE s END) END AS f
    FROM {table_name}"""


def _integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try({expr}::BIGINT) END"


def _coordinate_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9.]+([eE][+-]?[0-9]+)? *')
        AND isfinite(try({expr}::DOUBLE)) THEN try({expr}::DOUBLE) END"""


PARSED_FIX_LINES_SQL = f"""
SELECT line_id, delivery, coalesce(len(f) = 5, false) AS well_formed,
       {_integer_sql("f[1]")} AS id, {_integer_sql("f[2]")} AS oid,
       {_coordinate_sql("f[3]")} AS x, {_coordinate_sql("f[4]")} AS y,
       CASE WHEN try(f[5]::TIMESTAMP)::VARCHAR = trim(f[5], ' ') AND len(trim(f[5], ' ')) = 19
            THEN try(f[5]::TIMESTAMP) END AS ts
FROM ({_fields_sql("fix_lines")})
"""

PARSED_POI_LINES_SQL = f"""
SELECT line_id, coalesce(len(f) = 4, false) AS well_formed,
       {_integer_sql("f[1]")} AS poi_id, nullif(f[2], '') AS tags,
       {_coordinate_sql("f[3]")} AS x, {_coordinate_sql("f[4]")} AS y
FROM ({_fields_sql("poi_lines")})
"""

USABLE_FIX_LINES_SQL = f"""
SELECT * FROM ({PARSED_FIX_LINES_SQL})
WHERE well_formed AND id IS NOT NULL AND oid IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""

USABLE_POI_LINES_SQL = f"""
SELECT * FROM ({PARSED_POI_LINES_SQL})
WHERE well_formed AND poi_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""
