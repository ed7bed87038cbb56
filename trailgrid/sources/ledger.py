"""Versioned Parquet tables with atomic commits.

A commit log is a directory with one entry per commit, ``entry-0000000000/<table>/``. Commits are
atomic and immutable, so readers are isolated from in-progress updates and an interrupted update
can safely be retried. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from trailgrid.sources.folders import list_child_names, publishing

_ENTRY_PREFIX = "entry-"


class CommitLog:
    """An append-only log of commits under ``path``, each identified by a version number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = list_child_names(self.spark, self.path)
        return [
            int(name.removeprefix(_ENTRY_PREFIX))
            for name in names
            if name.startswith(_ENTRY_PREFIX)
        ]

    def next_entry(self) -> int:
        return max(self.entries(), default=-1) + 1

    def folder(self, entry: int) -> str:
        return f"{self.path}/{_ENTRY_PREFIX}{entry:010d}"

    def writing(self, entry: int) -> AbstractContextManager[str]:
        """Provide a staging path that is committed as version ``entry`` if the block succeeds."""
        return publishing(self.spark, self.folder(entry))

    def commit(self, entry: int, **tables: DataFrame) -> None:
        """Write the tables in one atomic commit."""
        with self.writing(entry) as staging_path:
            for name, df in tables.items():
                df.write.parquet(f"{staging_path}/{name}")

    def read(self, table_name: str, entries: Sequence[int] | None = None) -> DataFrame:
        """Read a table's rows from the given commits, or from all commits by default."""
        entries = self.entries() if entries is None else entries
        if not entries:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return self.spark.read.parquet(
            *(f"{self.folder(entry)}/{table_name}" for entry in entries)
        )

    def latest(self, table_name: str) -> DataFrame:
        """Read a table's rows from the latest commit."""
        return self.read(table_name, self.entries()[-1:])
