"""Sort-based exact deduplication. Equality is decided on the full text, never on a hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.llm.documents import (
    doc_id,
    select_one_row_per_key,
    read_documents,
    sanitised_text,
)
from trailgrid.llm.staging import staged

# Range partition boundaries are sampled to the driver, so limit them to a short text prefix.
SPLITTER_BYTES = 32

# Matches any whitespace run except a single space, which is the common case and needs no rewrite.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_RUNS_SCHEMA = (
    "run bigint, position bigint, doc_id bigint, text_sha256 string, content binary"
)

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY content)
"""


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null and empty
    texts are equal. Exactly one row with the smallest id is kept per group, even if rows are fully
    identical. ``keep_id`` is null only if no row in the group has an id.

    The texts are shuffled once. Range boundaries may fall inside a large duplicate group, spreading
    it across tasks; runs at the partition boundaries are compared afterwards.
    """
    scanned_df = staged(
        _sort_by_content(docs).mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA)
    )
    rows = scanned_df.filter(F.col("position").isNotNull()).drop("content")
    boundary_runs = scanned_df.filter(F.col("position").isNull()).select(
        "run", F.min("run").over(Window.partitionBy("content")).alias("first")
    )
    group_window = Window.partitionBy("first")
    runs = (
        rows.groupBy("run")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .join(boundary_runs, "run", "left")
        .withColumn("first", F.coalesce("first", "run"))
        .withColumn("keep_id", F.min("keep_id").over(group_window))
        .withColumn("group_size", F.sum("group_size").over(group_window))
    )
    is_kept = (F.col("position") == F.col("first")).alias("kept")
    return rows.join(runs, "run").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns unchanged."""
    kept_keys = (
        mark_exact_duplicates(docs)
        .filter("kept")
        .select(F.struct("doc_id", "text_sha256").alias("row"))
    )
    key = F.struct(doc_id(), F.sha2(_normalised_content(), 256).alias("text_sha256"))
    return select_one_row_per_key(docs, kept_keys, key)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one kept from its group of exact duplicates."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def _normalised_content() -> Column:
    return F.regexp_replace(sanitised_text(), _WHITESPACE_PATTERN, " ").cast("binary")


def _sort_by_content(docs: DataFrame) -> DataFrame:
    """Sort equal texts together by ascending id and add a globally increasing ``position``.

    ``checksum`` lets range partitioning separate texts with a common prefix, and ``origin`` (the
    source partition id) lets it separate identical rows.
    """
    rows = docs.select(doc_id(), _normalised_content().alias("content")).withColumns(
        {
            "head": F.substring("content", 1, SPLITTER_BYTES),
            "checksum": F.xxhash64("content"),
            "origin": F.spark_partition_id(),
        }
    )
    id_order = F.asc_nulls_last("doc_id")
    return (
        rows.repartitionByRange("head", "checksum", id_order, "origin")
        .sortWithinPartitions("head", "checksum", "content", id_order)
        .select(
            F.monotonically_increasing_id().alias("position"),
            "doc_id",
            F.sha2("content", 256).alias("text_sha256"),
            "content",
            "checksum",
        )
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each run of consecutive equal texts with its first position.

    Runs that may span partitions are emitted again at the end, with content and a null position.
    """
    prev_content, prev_run_id, first_checksum, boundary_runs = (
        pa.nulls(1, pa.binary()),
        0,
        None,
        [],
    )
    for batch in batches:
        content, checksums = (
            batch["content"].cast(pa.binary()),
            batch["checksum"].to_numpy(),
        )
        equals_prev = pa.concat_arrays(
            [pc.equal(content[:1], prev_content), pc.equal(content[1:], content[:-1])]
        )
        is_run_start = ~pc.fill_null(equals_prev, False).to_numpy(zero_copy_only=False)
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, batch["position"].to_numpy(), prev_run_id)
        )
        columns = {name: batch[name] for name in ("position", "doc_id", "text_sha256")}
        output_batch = pa.record_batch(
            {"run": run_ids, **columns, "content": pa.nulls(len(run_ids), pa.binary())}
        )
        yield output_batch

        prev_content = content[-1:]
        prev_run_id = run_ids[-1]
        first_checksum = checksums[0] if first_checksum is None else first_checksum
        boundary_checksums = (first_checksum, checksums[-1])
        boundary_runs = [
            run for run in boundary_runs if run["checksum"] in boundary_checksums
        ] + [
            {"run": run_ids[i], "content": content[i].as_py(), "checksum": checksums[i]}
            for i in np.flatnonzero(
                is_run_start & np.isin(checksums, boundary_checksums)
            )
        ]
    if boundary_runs:
        yield pa.RecordBatch.from_pylist(boundary_runs, output_batch.schema)
