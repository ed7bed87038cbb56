"""Table-backed deduplication for streams whose history is too large for streaming state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from trailgrid.sources.ledger import CommitLog
from trailgrid.sources.partitioned_table import PartitionedTable
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import filter_by_ids


class DeduplicationStore:
    """Stores a stream's distinct rows at ``path``.

    Rows are partitioned by ``partition_expr`` and sorted by the bigint column ``lookup_key``.

    Unlike streaming ``dropDuplicates``, it deduplicates before the shuffle, stores the rows
    compressed, and supports looking up the earlier rows affected by a late one. Each batch reads
    only the partitions it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookup_key: str, partition_expr: Column
    ):
        self.table = PartitionedTable(
            CommitLog(spark, path), partition_expr, [lookup_key]
        )
        self._lookup = lookup_key

    def add(
        self, batch: DataFrame, batch_id: int, **extra_tables: DataFrame
    ) -> DataFrame:
        """Store and return the new rows of a micro-batch. A replay returns the same rows."""
        if batch_id not in self.table.ledger.entries():
            new_rows = batch.distinct()
            if batch_id:
                incoming_rows = materialize(new_rows)
                new_rows = incoming_rows.subtract(self.related(incoming_rows))
            self.table.commit(batch_id, new_rows, **extra_tables)
        return self.table.written_by(batch_id)

    def related(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose partition and lookup key occur in ``keys``."""
        return filter_by_ids(
            self.table.read(self.table.touched_by(keys)), keys, self._lookup
        )
