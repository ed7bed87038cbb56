"""Spark session setup and helpers for partitioning and creating DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that a task can sort and hash its narrow rows several times within a few hundred MB.
ROWS_PER_TASK = 300_000


def local_session(
    cores: int | str = "*", memory: str = "8g", partitions: int = 8
) -> SparkSession:
    """Get or create a local session for experiments and tests. On a cluster, use ``spark-submit``."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("trailgrid")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps cores busy and caps tasks near ``ROWS_PER_TASK`` rows."""
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(n_rows / ROWS_PER_TASK))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows``.

    Spark sizes tasks by compressed bytes and never exceeds the configured shuffle partition count,
    which can leave millions of narrow rows in a single task.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(estimate_num_partitions(rows.sparkSession, n_rows), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has too few partitions for expensive per-row work.

    This applies to small or compressed files; large tables are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 3 < cores else df


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
