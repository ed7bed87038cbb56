"""A Jaccard self-join on word shingles that returns classes and link counts, not pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.llm.batches import (
    batches_up_to,
    build_binary_array,
    byte_slices,
    map_batches,
)
from trailgrid.llm.chosen_path import PARITY_BITS, ChosenPathPlan, candidate_families
from trailgrid.llm.documents import (
    no_broadcast,
    select_one_row_per_key,
    read_documents,
    row_key,
    sanitised_text,
)
from trailgrid.llm.linking import connected_groups, with_root
from trailgrid.llm.shingles import jaccard_matrix, minhash_sketches, shingle_sets
from trailgrid.llm.staging import staged, staged_step
from trailgrid.operators.components import compute_component_labels

# Approximate size limits per block. Each exact comparison holds up to two blocks in memory.
BLOCK_TEXTS = 512
BLOCK_BYTES = 2 << 20

_BATCH_BYTES = 2 << 20
# Shingling uses many times the input size in memory.
_SLICE_BYTES = 1 << 19


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their sets of ``width``-word shingles (see
    :func:`shingle_sets`) is at least ``threshold``. A class is a connected component, identified by
    its smallest id, which is null only if none of its rows has an id. ``n_links`` counts the other
    rows a row is linked to, including exact duplicates and identical rows. Null and blank texts are
    duplicates of each other.

    Every link is verified against the full texts. The chosen-path search finds a pair at the
    threshold with probability at least ``recall``, and the result does not depend on the
    partitioning.
    """
    classes = _compute_duplicate_classes(
        docs, ChosenPathPlan(threshold, recall), width, seed
    )
    return classes.select(
        "row.doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per :func:`jaccard_join` class."""
    classes = _compute_duplicate_classes(
        docs, ChosenPathPlan(threshold, recall), width, seed
    )
    return select_one_row_per_key(
        docs, classes.select(F.col("first").alias("row")).distinct(), row_key()
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class and link count of every document."""
    return jaccard_join(read_documents(spark, data_dir))


@staged_step
def _compute_duplicate_classes(
    docs: DataFrame, plan: ChosenPathPlan, width: int, seed: int
) -> DataFrame:
    """Return ``row, first, class_size, n_links``, deduplicating equal sets before the search."""
    texts = docs.select(row_key().alias("row"), sanitised_text().alias("text"))
    with batches_up_to(docs.sparkSession, _BATCH_BYTES):
        sketches = staged(_compute_sketches(texts, width, seed))
        sets = sketches.groupBy("digest", "sketch", "parity").agg(
            F.min(F.struct("row", "n_bytes")).alias("first"),
            F.count("*").alias("copies"),
        )
        sets = staged(
            sets.select(
                "*", "first.*", F.monotonically_increasing_id().alias("node")
            ).drop("first")
        )
        tiles = _assign_tiles(candidate_families(sets, plan), sets)
        links = _verify_candidates(
            tiles.join(sets.select("node", "row", "copies"), "node"), texts, plan, width
        )

    link_counts = links.groupBy("node").agg(F.sum("n_partners").alias("n_partners"))
    nodes = sets.select("node", "digest", "row", "copies").join(
        link_counts, "node", "left"
    )
    nodes = staged(with_root(nodes, connected_groups(links.select("node", "root"))))
    classes = nodes.groupBy("root").agg(
        F.min("row").alias("first"), F.sum("copies").alias("class_size")
    )
    n_links = (F.coalesce("n_partners", F.lit(0)) + F.col("copies") - 1).alias(
        "n_links"
    )
    results = nodes.join(staged(classes), "root").select(
        "digest", "first", "class_size", n_links
    )
    return sketches.select("row", "digest").join(results, "digest").drop("digest")


def _compute_sketches(texts: DataFrame, width: int, seed: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in byte_slices(batch["text"], _SLICE_BYTES):
                sets = shingle_sets(batch["text"][chunk], width)
                tokens = minhash_sketches(sets, seed)
                yield pa.record_batch(
                    {
                        "row": batch["row"][chunk],
                        "n_bytes": pc.binary_length(batch["text"][chunk]).cast(
                            pa.int64()
                        ),
                        "digest": [
                            hashlib.sha256(shingles).digest()[:16] for shingles in sets
                        ],
                        "sketch": build_binary_array(
                            tokens, np.arange(len(sets) + 1) * tokens[0].nbytes
                        ),
                        "parity": np.packbits(tokens[:, :PARITY_BITS] & 1).view(
                            np.int64
                        ),
                    }
                )

    row_type = texts.schema["row"].dataType.simpleString()
    schema = (
        f"row {row_type}, n_bytes bigint, digest binary, sketch binary, parity bigint"
    )
    return map_batches(texts, sketch_batches, schema)


@staged_step
def _assign_tiles(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each candidate to one block and list all the blocks its families span.

    Returns ``node, block, other_blocks``. A pair can be in many families but only one tile (the
    pair of its blocks), so no link is counted twice. Nodes are grouped by the smallest node in
    their families, which keeps a small group in one block; a large group is hash-partitioned across
    as many blocks as it needs.
    """
    family_anchors = staged(
        families.groupBy("family").agg(F.min("node").alias("anchor"))
    )
    block_fraction = F.greatest(
        F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS)
    ).alias("share")
    node_anchors = (
        families.join(family_anchors, "family")
        .groupBy("node")
        .agg(F.min("anchor").alias("anchor"))
    )
    node_anchors = staged(
        node_anchors.join(sets.select("node", block_fraction), "node")
    )
    block_counts = staged(
        node_anchors.groupBy("anchor").agg(F.ceil(F.sum("share")).alias("n_blocks"))
    )
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("n_blocks"))).alias(
        "block"
    )
    assignments = staged(
        families.join(
            node_anchors.join(block_counts, "anchor").select("node", block), "node"
        )
    )
    family_blocks = assignments.groupBy("family").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )
    return (
        assignments.join(staged(family_blocks), "family")
        .groupBy("node", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("other_blocks"))
    )


@staged_step
def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, plan: ChosenPathPlan, width: int
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return ``node, root, n_partners`` per tile.

    A node's links within a tile are summarised as a count and a single edge to its component root.
    """
    threshold = plan.threshold

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.hstack(
                [
                    _compute_tile_links(tile.values, threshold, width)
                    for tile in batch["members"]
                ]
            )
            yield pa.record_batch(list(links), ["node", "root", "n_partners"])

    block = F.col("block")
    other_block = F.col("other")
    member = F.struct("node", "copies", (block <= other_block).alias("is_left"), "text")
    tiles = (
        texts.join(no_broadcast(staged(candidates)), "row")
        .dropDuplicates(["node"])
        .withColumn("other", F.explode("other_blocks"))
        .groupBy(F.least(block, other_block), F.greatest(block, other_block))
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )
    return map_batches(
        tiles, compare_tiles, "node bigint, root bigint, n_partners bigint"
    )


def _compute_tile_links(
    members: pa.StructArray, threshold: float, width: int
) -> np.ndarray:
    nodes, copies, is_left = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "is_left")
    )
    sets = shingle_sets(members.field("text"), width)
    left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    if len(right):
        is_linked = (
            jaccard_matrix([sets[i] for i in left], [sets[i] for i in right])
            >= threshold
        )
    else:
        right, is_linked = left, np.triu(jaccard_matrix(sets, sets) >= threshold, 1)
    rows, columns = np.nonzero(is_linked)
    edges = np.stack([left[rows], right[columns]])
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1].ravel()], len(nodes)
    ).astype(np.int64)
    roots = nodes[compute_component_labels(edges, len(nodes))]
    return np.stack([nodes, roots, link_counts])[:, link_counts > 0]
