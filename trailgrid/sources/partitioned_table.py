"""A table backed by a commit log, whose updates read and write only the affected partitions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from trailgrid.session import create_local_dataframe
from trailgrid.sources.folders import list_child_names, read_text, write_text
from trailgrid.sources.ledger import CommitLog

# Tiered compaction merges this many directories at one level into one at the next level. This keeps
# both the directory count per partition and the write amplification logarithmic.
FOLDERS_PER_COMPACTION = 8


class PartitionedTable:
    """A table partitioned by a non-null integer expression with at most a few thousand values.

    Each commit stores the rows it wrote, sorted by ``sort_columns``, and a manifest listing each
    partition's current directories as pairs of commit version and compaction level.
    """

    def __init__(
        self, ledger: CommitLog, partition_expr: Column, sort_columns: Sequence[str]
    ):
        self.ledger = ledger
        self._partition = partition_expr.cast("long").alias("partition")
        self._order = sort_columns

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            str(value) for (value,) in rows.select(self._partition).distinct().collect()
        }

    def read(
        self, partitions: set[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read current rows, optionally only those in ``partitions`` or written ``before`` a version."""
        manifest = self._manifest()
        folders = (
            self._folder(entry, level, partition)
            for partition, folder_refs in manifest["partitions"].items()
            for entry, level in folder_refs
            if (partitions is None or partition in partitions)
            and (before is None or entry < before)
        )
        return self._scan(folders, manifest)

    def written_by(self, entry: int) -> DataFrame:
        """Read the rows passed to the given commit, excluding rows it only compacted."""
        partitions = self._partitions_in(f"{self.ledger.folder(entry)}/rows-0")
        return self._scan(
            (self._folder(entry, 0, partition) for partition in partitions),
            self._manifest(),
        )

    def commit(
        self,
        entry: int,
        rows: DataFrame,
        replace: bool = False,
        **extra_tables: DataFrame,
    ) -> None:
        """Append ``rows``, or overwrite their partitions if ``replace`` is set.

        Any ``extra_tables`` are written in the same commit.
        """
        manifest = (
            self._manifest()
            if entry
            else {"schema": rows.schema.json(), "partitions": {}}
        )
        partitions = manifest["partitions"]
        with self.ledger.writing(entry) as staging_path:
            self._compact(manifest, entry, staging_path)
            for name in self._write(rows, f"{staging_path}/rows-0"):
                partitions[name] = [
                    *([] if replace else partitions.get(name, [])),
                    (entry, 0),
                ]
            for name, table in extra_tables.items():
                table.write.parquet(f"{staging_path}/{name}")
            write_text(
                self.ledger.spark, f"{staging_path}/manifest.json", json.dumps(manifest)
            )

    def _compact(self, manifest: dict, entry: int, staging_path: str) -> None:
        partitions = manifest["partitions"]
        levels = {
            level for folder_refs in partitions.values() for _, level in folder_refs
        }
        for level in sorted(levels, reverse=True):
            folders = []
            for partition, folder_refs in partitions.items():
                candidates = [
                    self._folder(e, lvl, partition)
                    for e, lvl in folder_refs
                    if lvl == level
                ]
                if len(candidates) >= FOLDERS_PER_COMPACTION:
                    folders += candidates
                    folder_refs[:] = [
                        (e, lvl) for e, lvl in folder_refs if lvl != level
                    ]
                    folder_refs.append((entry, level + 1))
            if folders:
                self._write(
                    self._scan(folders, manifest), f"{staging_path}/rows-{level + 1}"
                )

    def _write(self, rows: DataFrame, path: str) -> list[str]:
        # The rebalance hint splits skewed partitions across multiple tasks.
        rebalanced = rows.select("*", self._partition).hint("rebalance", "partition")
        rebalanced = rebalanced.sortWithinPartitions("partition", *self._order)
        rebalanced.write.partitionBy("partition").parquet(path)
        return self._partitions_in(path)

    def _partitions_in(self, path: str) -> list[str]:
        return [
            name.split("=")[1]
            for name in list_child_names(self.ledger.spark, path)
            if "=" in name
        ]

    def _folder(self, entry: int, level: int, partition: str) -> str:
        return f"{self.ledger.folder(entry)}/rows-{level}/partition={partition}"

    def _manifest(self) -> dict:
        if not (entries := self.ledger.entries()):
            raise FileNotFoundError(
                f"nothing has been written to {self.ledger.path} yet"
            )
        path = f"{self.ledger.folder(entries[-1])}/manifest.json"
        return json.loads(read_text(self.ledger.spark, path))

    def _scan(self, folders: Iterable[str], manifest: dict) -> DataFrame:
        spark = self.ledger.spark
        schema = StructType.fromJson(json.loads(manifest["schema"]))
        if folders := list(folders):
            return spark.read.schema(schema).parquet(*folders)
        return create_local_dataframe(spark, [], schema)
