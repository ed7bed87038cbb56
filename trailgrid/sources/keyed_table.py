"""A merge-on-read table with a primary key, whose updates are written as deltas."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailgrid.session import create_local_dataframe
from trailgrid.sources.ledger import CommitLog

SNAPSHOT_INTERVAL = 16


class KeyedTable:
    """A primary-key table at ``path``, with versions numbered consecutively from 0.

    Most commits store only upserted rows and tombstones for deleted keys. A full snapshot is
    written every ``snapshot_every`` commits, which bounds the number of commits a reader merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.ledger = CommitLog(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table state prior to version ``before``.

        ``narrow`` is a filter on key columns, which is applied before the changes are merged.
        """
        versions = [
            version
            for version in self.ledger.entries()
            if before is None or version < before
        ]
        if not versions:
            return create_local_dataframe(self.ledger.spark, [], self._schema)
        snapshot_version = versions[-1] - versions[-1] % self._snapshot_every
        changes = self.ledger.read("rows", range(snapshot_version, versions[-1] + 1))
        changes = changes if narrow is None else narrow(changes)
        if snapshot_version == versions[-1]:
            return changes.select(*self._schema.names)
        return self._merge(changes)

    def update(
        self, version: int, rows: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``rows``, in one atomic commit."""
        changes = rows.select(*self._schema.names, F.lit(True).alias("live"))
        if remove is not None:
            tombstones = remove.select(*self._key, F.lit(False).alias("live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("update", F.lit(version))

        if version == 0:
            changes = changes.filter("live")
        elif version % self._snapshot_every == 0:
            metadata_cols = {"live": F.lit(True), "update": F.lit(version - 1)}
            previous_rows = self.read(before=version).withColumns(metadata_cols)
            changes = self._merge(previous_rows.unionByName(changes)).withColumns(
                metadata_cols
            )
        self.ledger.commit(version, rows=changes)

    def _merge(self, changes: DataFrame) -> DataFrame:
        values = F.struct(
            "live", *(name for name in self._schema.names if name not in self._key)
        )
        latest_rows = changes.groupBy(*self._key).agg(
            F.max_by(values, F.struct("update", "live")).alias("row")
        )
        return (
            latest_rows.filter("row.live")
            .select(*self._key, "row.*")
            .select(*self._schema.names)
        )
