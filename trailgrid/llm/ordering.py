"""Global running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgrid.llm.documents import unique_column_name
from trailgrid.llm.expressions import array_literal
from trailgrid.llm.staging import staged


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``weight`` ordered by ``order_by``.

    The sum includes the current row and its ties. Rows are range-partitioned, and only one total
    per partition is collected to the driver.
    """
    partition_col = unique_column_name(df, "part")
    partitioned = staged(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    partition_totals = dict(
        partitioned.groupBy(partition_col).agg(F.sum(weight)).collect()
    )
    offsets = accumulate(
        (partition_totals.get(n, 0) for n in range(max(partition_totals, default=0))),
        initial=0,
    )
    local_cumsum = F.sum(weight).over(
        Window.partitionBy(partition_col).orderBy(*order_by)
    )
    return partitioned.withColumn(
        output_col,
        F.get(array_literal(offsets, "bigint"), partition_col) + local_cumsum,
    ).drop(partition_col)
