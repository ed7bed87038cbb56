"""Partition rows with a k-d tree into shards of equal byte size and similar metadata."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trailgrid.llm.documents import (
    join_results,
    doc_id,
    select_one_row_per_key,
    read_documents,
    sanitised_text,
)
from trailgrid.llm.ordering import with_running_total
from trailgrid.llm.staging import staged, staged_step

# A group is never split if it fits in this fraction of a shard or is no larger than the largest row.
MAX_UNSPLIT_GROUP_SHARE = 0.01


def assign_shards(
    rows: DataFrame,
    size: str,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, a dense 0-based row index in pseudorandom order per shard.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. All nodes in a tree level
    are split at once, each along its widest dimension, at the exact median weighted by ``size`` (or
    the corresponding quantile for an odd number of leaves). Widths are normalized by the range of
    the whole table. Numeric ``dimensions`` are used as is; others are treated as categorical and
    hashed. Rows are sorted once per level, so pass document metadata rather than the texts.

    Ties are broken by the next widest dimensions and then by a row hash, so skewed values and
    duplicate rows can be split like any others. Rows with the same ``group`` stay adjacent in the
    tree, and only large groups can be split. A shard's size therefore deviates from the mean by at
    most the largest row or ``MAX_UNSPLIT_GROUP_SHARE`` of a shard, whichever is greater. Small
    inputs may leave shards empty. Null and non-finite dimensions sort first, null groups compare
    equal, and a null or negative size counts as 0.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or positive target_bytes"
        )
    if not dimensions:
        raise ValueError("at least one dimension is needed")

    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    points = staged(
        rows.select(
            F.struct("*").alias("row"),
            F.greatest(F.col(size).cast("bigint"), F.lit(0)).alias("size"),
            F.array(*(_hash_coordinate(rows, name) for name in dimensions)).alias(
                "point"
            ),
            (F.xxhash64(group) if group else row_hash).alias("group"),
            F.array(row_hash, F.monotonically_increasing_id()).alias("identity"),
        )
    )
    stats = points.agg(
        F.sum("size"), F.max("size"), *map(_axis_range, range(len(dimensions)))
    )
    total_bytes, max_row_bytes, *full_widths = (value or 0 for value in stats.first())
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    leaf_bytes = total_bytes / shards

    nodes = _root(
        points, shards, max(max_row_bytes, MAX_UNSPLIT_GROUP_SHARE * leaf_bytes)
    )
    for _ in range((shards - 1).bit_length()):
        nodes = _split_nodes(nodes, full_widths, leaf_bytes)

    passthrough_names = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    columns = (F.col("row")[name].alias(name) for name in passthrough_names)
    return _add_slot_index(nodes.select("row", "identity", "shard")).select(
        *columns, "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write all rows and columns to ``<path>/shard=<n>``, sorted by ``slot``.

    Shards are assigned as in :func:`document_shards`. An existing directory is not overwritten.
    """
    join_key = F.struct(
        doc_id(), F.xxhash64(F.to_json(F.struct("*"))).alias("row_hash")
    )
    assignments = _assign_document_shards(docs, shards, join_key.alias("row")).select(
        "row", "shard", "slot"
    )
    # Deduplicate before the join; each duplicate has its own assignment, which restores the count.
    sharded = join_results(
        select_one_row_per_key(docs, assignments, join_key), assignments, join_key
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by language, source and length.

    A document's size is its text length in bytes plus eight for its id. Identical texts form a group.
    """
    checksum = F.crc32(sanitised_text()).alias("text_crc32")
    return _assign_document_shards(
        read_documents(spark, data_dir), shards, doc_id(), checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _assign_document_shards(
    docs: DataFrame, shards: int, *extra_columns: Column
) -> DataFrame:
    size = F.octet_length(sanitised_text()).cast("bigint") + 8
    metadata = docs.select(
        *extra_columns,
        "lang",
        "source",
        size.alias("size"),
        F.log(size).alias("log_size"),
        F.xxhash64(sanitised_text()).alias("text_hash"),
    )
    dimensions = ["lang", "source", "log_size"]
    return assign_shards(metadata, "size", dimensions, shards=shards, group="text_hash")


def _hash_coordinate(rows: DataFrame, name: str) -> Column:
    if isinstance(rows.select(name).schema[0].dataType, NumericType):
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.when(F.col(name).isNotNull(), F.hash(name).cast("double"))


def _axis_range(axis: int) -> Column:
    return F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])


@staged_step
def _root(points: DataFrame, shards: int, max_unit_bytes: float) -> DataFrame:
    """Build the root node, giving all rows in a group the same coordinates.

    A group is treated as one indivisible unit unless it exceeds ``max_unit_bytes``.
    """
    groups = points.groupBy("group").agg(
        F.min("point").alias("point"), F.sum("size").alias("unit_size")
    )
    is_divisible = F.col("unit_size") > max_unit_bytes
    return (
        points.drop("point")
        .join(staged(groups), "group")
        .withColumns(
            {"divisible": is_divisible, "shard": F.lit(0), "leaves": F.lit(shards)}
        )
        .withColumn(
            "unit_size",
            F.when(is_divisible, F.col("size")).otherwise(F.col("unit_size")),
        )
    )


@staged_step
def _split_nodes(
    nodes: DataFrame, full_widths: Sequence[float], leaf_bytes: float
) -> DataFrame:
    """Split every node in two. A node is identified by its first ``shard`` and number of ``leaves``.

    Split points target global multiples of ``leaf_bytes``, so errors do not accumulate.
    """
    widths = [
        F.nvl(_axis_range(n), F.lit(0.0)) / (full_width or 1)
        for n, full_width in enumerate(full_widths)
    ]
    axis_sort_keys = [
        F.struct((-w).alias("by"), F.lit(n).alias("axis")) for n, w in enumerate(widths)
    ]
    axis_order = staged(
        nodes.groupBy("shard").agg(
            F.sort_array(F.array(*axis_sort_keys))["axis"].alias("axes")
        )
    )
    sort_keys = {
        f"key{n}": F.get("point", F.col("axes")[n]) for n in range(len(full_widths))
    }
    sort_keys |= {
        "group_key": F.col("group"),
        "row_key": F.when(F.col("divisible"), F.col("identity")),
    }
    ordered = with_running_total(
        nodes.join(axis_order, "shard").withColumns(sort_keys),
        ["shard", *sort_keys],
        F.col("size"),
        "through",
    )

    shard, leaves = F.col("shard"), F.col("leaves")
    left_leaves = F.shiftright(leaves, 1)
    midpoint = F.col("through") - F.col("unit_size") / 2
    is_left = (leaves > 1) & (midpoint < (shard + left_leaves) * leaf_bytes)
    child_columns = {
        "shard": F.when(is_left, shard).otherwise(shard + left_leaves),
        "leaves": F.when(is_left, left_leaves).otherwise(leaves - left_leaves),
    }
    return ordered.withColumns(child_columns).select(*nodes.columns)


def _add_slot_index(sharded: DataFrame) -> DataFrame:
    ranked = with_running_total(sharded, ["shard", "identity"], F.lit(1), "rank")
    min_ranks = staged(ranked.groupBy("shard").agg(F.min("rank").alias("first")))
    return ranked.join(min_ranks, "shard").withColumn(
        "slot", F.col("rank") - F.col("first")
    )
