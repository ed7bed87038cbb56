"""Truncate lineage between an operator's steps while keeping disk usage bounded.

Staged tables are written to the shared checkpoint directory, so losing an executor only requires
rerunning its active tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from trailgrid.sources.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a staging table and clean up the shuffle files used to compute it."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


def staged_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to stage its result and delete its intermediate staging tables."""

    @functools.wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(rows.sparkSession, "rows")
        with scratch_scope(rows.sparkSession):
            return _write_and_read(step(rows, *args, **kwargs), path)

    return wrapper


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(path)
