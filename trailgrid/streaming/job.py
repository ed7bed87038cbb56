"""Base classes for streaming jobs: checkpointing, an idempotent sink and access to the result."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailgrid.sources.keyed_table import KeyedTable
from trailgrid.sources.ledger import CommitLog
from trailgrid.sources.scratch import scratch_scope

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.ledger = CommitLog(spark, f"{path}/result")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the stream unchanged."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, reading it once and committing log entry ``batch_id`` last."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last committed micro-batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._apply_once)
        )
        with _temporary_default_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.ledger.entries():
            # A replayed batch must still be evaluated so stateful operators commit their state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)


class UpsertJob(StreamJob):
    """A job whose result is a keyed table. By default, it upserts the prepared stream's rows."""

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, self.ledger.path, self.schema, self.key)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.update(batch_id, batch)

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _temporary_default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config on start."""
    defaults = dict(_STATE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each shuffle partition has its own state store, and 200 is excessive on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
