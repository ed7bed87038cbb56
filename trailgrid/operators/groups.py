"""Apply vectorized functions to row groups that Spark has already split to a bounded size.

``applyInArrow`` sends every group to Python separately, which is slow when most groups are tiny.
This module sorts each partition instead and passes all complete groups of an Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, ArrayLike]
GroupScan = Callable[[pa.Table, np.ndarray], Iterable[Columns]]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_fn: GroupScan,
    schema: StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``scan_fn(table, group_starts)`` to batches of complete groups and return its output.

    Rows are grouped by ``keys`` and sorted by ``order_by`` within each group. ``group_starts`` holds
    the offset of each group in ``table``. If ``num_partitions`` is omitted, Spark chooses it.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        for columns in scan_fn(table, np.flatnonzero(flag_group_starts(table, keys))):
            arrays = [columns[name] for name in arrow_schema.names]
            yield from pa.table(arrays, names=arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            last_group_start = np.flatnonzero(flag_group_starts(batch, keys))[-1]
            if last_group_start:
                yield from scan_batches([*buffer, batch.slice(0, last_group_start)])
                buffer = []
            buffer.append(batch.slice(last_group_start))
        if buffer:
            yield from scan_batches(buffer)

    partitioned_df = (
        df.repartition(*keys)
        if num_partitions is None
        else df.repartition(num_partitions, *keys)
    )
    return partitioned_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        scan_partition, schema
    )


def flag_group_starts(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Flag the first row and each row whose ``columns`` differ from the previous row (null-safe)."""
    is_group_start = np.zeros(len(table), dtype=bool)
    is_group_start[0] = True
    for name in columns:
        current = table[name][1:]
        previous = table[name][:-1]
        changed = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        is_group_start[1:] |= changed.to_numpy(zero_copy_only=False)
    return is_group_start
