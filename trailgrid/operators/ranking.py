"""Top-k queries and global ranking."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgrid.sources.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_REPEAT_BLOCK_SIZE = 100_000


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, with a 1-based ``rank_col`` as the first column."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def add_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive 0-based ``rank`` without moving all rows to a single partition."""
    df = materialize(
        df.orderBy(*order_by).withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    rank = F.get(F.lit(offsets), partition_id) + F.col("rank").bitwiseAND(
        2**_ROW_BITS - 1
    )
    return df.withColumn("rank", rank)


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, with a 0-based index in ``index_col``.

    ``count`` must be positive. Rows are exploded in blocks to avoid building one large array.
    """
    block_start = F.col(index_col)
    block_starts = F.sequence(F.lit(0), count - 1, F.lit(_REPEAT_BLOCK_SIZE))
    indices = F.sequence(
        block_start, F.least(block_start + _REPEAT_BLOCK_SIZE, count) - 1
    )
    return df.withColumn(index_col, F.explode(block_starts)).withColumn(
        index_col, F.explode(indices)
    )
