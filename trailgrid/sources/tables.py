"""Readers for a data directory's tables, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trailgrid.model import FIX_SCHEMA, POI_SCHEMA
from trailgrid.session import ensure_min_partitions

MAX_PUSHED_IDS = 2000
# Limit the micro-batch size so that stopping during a backlog loses at most one batch of work.
BATCH_BYTES_PER_CORE = 128 << 20

SCHEMAS = {
    "fixes": FIX_SCHEMA,
    "pois": POI_SCHEMA,
    "fix_lines": "line_id bigint, delivery int, line string",
    "poi_lines": "line_id bigint, line string",
    "trip_labels": "id bigint, oid bigint, travel_mode string",
    "search_boxes": (
        "box_id bigint, min_x double, min_y double, max_x double, max_y double, "
        "from_ts timestamp_ntz, to_ts timestamp_ntz"
    ),
    "geofences": "fence_id bigint, fence_name string, x double, y double, radius double",
    "districts": "district_id bigint, district_name string, ring array<struct<x:double, y:double>>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table. Raw lines are repartitioned if needed, since parsing is expensive."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return ensure_min_partitions(df) if name.endswith("_lines") else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream the table's files in micro-batches sized by :func:`rate_limited_reader`."""
    # A file stream requires a directory or a glob. The braces form a glob that also matches a file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        rate_limited_reader(spark, **options).schema(SCHEMAS[name]).parquet(path_glob)
    )


def rate_limited_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Return a stream reader whose batch size scales with the cores, unless set in ``options``."""
    if "maxFilesPerTrigger" not in options:
        max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options = {"maxBytesPerTrigger": str(max_bytes), **options}
    return spark.readStream.options(**options)


def filter_by_ids(stored: DataFrame, lookup_df: DataFrame, id_col: str) -> DataFrame:
    """Return the stored rows whose bigint ``id_col`` value appears in ``lookup_df``.

    Up to ``MAX_PUSHED_IDS`` ids are pushed down to the scan, which can then skip non-matching row
    groups. Larger id sets fall back to a semi-join.
    """
    ids = lookup_df.select(id_col).dropna().distinct()
    id_literals = [str(row[0]) for row in ids.take(MAX_PUSHED_IDS + 1)]
    if len(id_literals) > MAX_PUSHED_IDS:
        return stored.join(ids, id_col, "semi").select(*stored.columns)
    return stored.filter(
        F.expr(f"{id_col} IN ({', '.join(id_literals)})")
        if id_literals
        else F.lit(False)
    )
