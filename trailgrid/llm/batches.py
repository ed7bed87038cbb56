"""Helpers for the Arrow batches that Python tasks receive."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_up_to(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to ``max_bytes`` plus one row for jobs that run inside this context.

    Each batch is held off-heap twice: once in the JVM and once in the Python worker.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory to the OS as each task ends.

    Python workers are reused across tasks and would otherwise retain their peak memory in later
    stages.
    """

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release, schema)


def byte_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of at most ``max_bytes`` plus one value, to bound memory usage."""
    sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array and the offsets that delimit its values."""
    values = pc.fill_null(values.cast(pa.binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of :func:`get_data_and_offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_by_bounds(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the ``parts`` between each pair of consecutive ``bounds`` into one value."""
    data, offsets = get_data_and_offsets(parts)
    return build_binary_array(data, offsets[bounds])


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast data and caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
