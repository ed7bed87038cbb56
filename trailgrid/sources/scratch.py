"""Intermediate tables in the cluster's shared checkpoint directory.

Unlike cached blocks, they survive executor loss and give the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trailgrid.sources.folders import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    Outside a scope they are kept until the application ends, since lazy results may depend on them.
    A long-running application should run each job, and write its result, inside a scope.
    """
    temp_dir = _scratch_folder(spark)
    token = _scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.remove()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path for intermediate data."""
    return f"{_scope.get() or _scratch_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing to Parquet and reading back."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


class IterationCheckpoint:
    """A checkpoint that a job rewrites on every iteration. Only the latest copy is kept."""

    def __init__(self, initial: DataFrame):
        self._folder = _scratch_folder(initial.sparkSession)
        self.rows = _write_and_read(initial, f"{self._folder.path}/rows")

    def replace(self, rows: DataFrame) -> None:
        previous_dir, self._folder = self._folder, _scratch_folder(rows.sparkSession)
        self.rows = _write_and_read(rows, f"{self._folder.path}/rows")
        previous_dir.remove()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(
        spark, _scope.get() or _default_scratch_root(spark), "trailgrid"
    )


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
