"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), with DataFrame operations only.

Stop words are frequent in prose and rare in menus and listings. The chains of content words that
follow them therefore capture a document's main content rather than its boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.llm.documents import no_broadcast, row_key, split_words
from trailgrid.llm.expressions import bind
from trailgrid.llm.linking import (
    groups_within_buckets,
    drop_singleton_buckets,
    with_root,
)
from trailgrid.llm.staging import staged, staged_step

# Articles, auxiliaries and other stop words in English, German, French and Spanish.
ANCHOR_WORDS = tuple("""
    a an the is are was were be been have has had will can of and to in that it
    der die das den dem ein eine ist sind war hat und von zu nicht
    le la les un une des du de est sont et que qui
    el los las una es son del y en
    """.split())
SIGNATURE_BITS = 48
# A span of this many words with no chain start is rare in prose and longer than a small menu.
LONG_SPAN_LENGTH = 16


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = ANCHOR_WORDS,
    chain: int = 3,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct hashes of each anchor and the ``chain`` content words after it.

    A chain takes every ``distance``-th non-anchor word and may be truncated at the end of the text.
    Where anchors do not cover the text, every word is used as an anchor instead. This fallback
    applies to spans of ``LONG_SPAN_LENGTH`` or more words in which no content word follows an
    anchor, and to the whole text if it has too few chains to cover half of it, ignoring repetition.
    A text with no words gets a single signature of its raw characters, and null is treated as
    empty. The result is therefore never empty, and equal texts have equal signature sets.
    """

    def hash_signature(*parts: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*parts), 64 - SIGNATURE_BITS)

    def get_chain_words(words: Column, start: Column) -> list[Column]:
        return [F.get(words, start + n * distance - 1) for n in range(1, chain + 1)]

    def hash_anchor_chains(
        words: Column, anchor_positions: Column, content_words: Column
    ) -> Column:
        # An anchor's position minus its index among anchors is the count of content words before it.
        def hash_chain_at(position: Column, index: Column) -> Column:
            chain_words = get_chain_words(content_words, position - index)
            return F.when(
                chain_words[0].isNotNull(),
                hash_signature(F.get(words, position), *chain_words),
            )

        return F.array_distinct(
            F.array_compact(F.transform(anchor_positions, hash_chain_at))
        )

    def find_long_span_positions(words: Column, anchor_positions: Column) -> Column:
        def get_next_position(positions: Column, index: Column) -> Column:
            return F.coalesce(F.get(positions, index + 1), F.size(words))

        def expand_spans(starts: Column) -> Column:
            def expand_span(start: Column, index: Column) -> Column:
                end = get_next_position(starts, index)
                return F.when(
                    end - start > LONG_SPAN_LENGTH, F.sequence(start + 1, end - 1)
                )

            return F.flatten(F.array_compact(F.transform(starts, expand_span)))

        chain_starts = F.filter(
            anchor_positions,
            lambda pos, i: get_next_position(anchor_positions, i) > pos + 1,
        )
        return bind(F.concat(F.array(F.lit(-1)), chain_starts), expand_spans)

    def add_fallback_hashes(
        words: Column, anchor_positions: Column, anchor_hashes: Column
    ) -> Column:
        def hash_chain_at(position: Column) -> Column:
            return hash_signature(
                F.get(words, position), *get_chain_words(words, position + 1)
            )

        all_hashes = F.transform(words, lambda _, position: hash_chain_at(position))
        max_words = 2 * (chain + 1) * F.size(anchor_hashes)
        # The first condition is only a short-circuit, so prose skips the more expensive second one.
        is_sparse = (F.size(words) > max_words) & (
            F.size(F.array_distinct(all_hashes)) > max_words
        )
        span_hashes = F.transform(
            find_long_span_positions(words, anchor_positions), hash_chain_at
        )
        return F.concat(
            anchor_hashes, F.when(is_sparse, all_hashes).otherwise(span_hashes)
        )

    def compute_signatures(words: Column) -> Column:
        def hash_chains(anchor_positions: Column) -> Column:
            content_words = F.filter(words, lambda word: ~word.isin(*anchors))
            return bind(
                bind(
                    content_words,
                    lambda content_words: hash_anchor_chains(
                        words, anchor_positions, content_words
                    ),
                ),
                lambda anchor_hashes: add_fallback_hashes(
                    words, anchor_positions, anchor_hashes
                ),
            )

        anchor_positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(*anchors), i))
        )
        return F.when(F.size(words) > 0, bind(anchor_positions, hash_chains)).otherwise(
            F.array(hash_signature(text))
        )

    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.array_distinct(bind(split_words(text), compute_signatures)))


def format_fingerprint(signatures: Column) -> Column:
    """Concatenate the signatures into one string, with twelve hex digits each."""
    hex_values = F.transform(
        signatures, lambda value: F.lpad(F.hex(value), SIGNATURE_BITS // 4, "0")
    )
    return F.lower(F.array_join(hex_values, ""))


def jaccard_similarity(a: Column, b: Column, min_similarity: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes rule out ``min_similarity``."""
    sizes = F.size(a), F.size(b)
    jaccard = bind(
        F.size(F.array_intersect(a, b)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    return F.when(
        F.least(*sizes) / F.greatest(*sizes) >= min_similarity, jaccard
    ).otherwise(0.0)


@staged_step
def fingerprint_classes(
    docs: DataFrame, threshold: float = 0.8, signatures: Column | None = None
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    Returns ``row, class_id, class_size``, where ``row`` is the :func:`row_key` expected by
    :func:`join_results`. Duplicate rows share one result row and all count towards the size.
    ``class_id`` is the smallest id in the class, null only if no member has an id. Null and empty
    texts form one class. ``signatures`` defaults to the :func:`spot_signatures` of ``text``.

    The search is exact. Identical sets are deduplicated first, and each set is compared only with
    sets of compatible length that share one of its rarest signatures (prefix filtering).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    signatures = spot_signatures(F.col("text")) if signatures is None else signatures
    digest = F.struct(F.xxhash64("content"), F.xxhash64(F.lit(1), "content"))
    fingerprints = docs.select(row_key().alias("row"), signatures.alias("content"))
    fingerprints = staged(
        fingerprints.withColumns(
            {"digest": digest, "node": F.monotonically_increasing_id()}
        )
    )
    sets = staged(
        fingerprints.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.count("*").alias("weight"),
            F.min("row.doc_id").alias("doc_id"),
        )
    )
    contents = no_broadcast(fingerprints.select("node", "content"))
    prefix_index = _build_prefix_index(
        contents.join(sets.select("node"), "node"), threshold
    )
    prefix_index = staged(prefix_index.join(sets.select("node", "weight"), "node"))

    def may_match(a: Column, b: Column) -> Column:
        min_overlap = (a.length + b.length) * threshold / (1 + threshold)
        return F.least(a.remaining, b.remaining) >= min_overlap - 1e-9

    def is_match(a: Column, b: Column) -> Column:
        return jaccard_similarity(a, b, threshold) >= threshold

    candidates = staged(contents.join(prefix_index.select("node").distinct(), "node"))
    labelled_sets = staged(
        with_root(
            sets, groups_within_buckets(prefix_index, candidates, may_match, is_match)
        )
    )
    classes = labelled_sets.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("weight").alias("class_size")
    )
    rows = fingerprints.select("row", "digest").distinct()
    return rows.join(labelled_sets.join(staged(classes), "root"), "digest").select(
        "row", "class_id", "class_size"
    )


@staged_step
def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of rare signatures, partitioned by set length.

    Returns ``bucket, node, summary``. Two sets that meet the threshold share a signature in their
    prefixes (the rarest ``1 - threshold`` of their signatures), and their lengths fall in the same
    or adjacent partitions. ``summary.remaining`` is an upper bound on their overlap, provided this
    signature is the rarest one they share.
    """
    length = F.col("length")
    postings = sets.select("node", F.size("content").alias("length"), "content")
    postings = postings.select("node", "length", F.explode("content").alias("bucket"))
    shared_signatures = (
        drop_singleton_buckets(postings)
        .groupBy("node", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_members", "bucket")))[
                "bucket"
            ].alias("shared")
        )
    )
    # Signatures unique to a set sort first and may take up its entire prefix.
    prefix_length = F.size("shared") - F.ceil(length * threshold - 1e-9).cast("int") + 1
    prefix = F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)))
    length_partition = F.floor(F.log(length) / (1e-6 - math.log(threshold)))
    remaining = (F.col("n_shared") - F.col("position")).alias("remaining")
    return (
        shared_signatures.withColumn("n_shared", F.size("shared"))
        .select(
            "node",
            "length",
            "n_shared",
            F.posexplode(prefix).alias("position", "signature"),
        )
        .select(
            F.explode(
                F.array(
                    *(F.xxhash64("signature", length_partition + n) for n in (0, 1))
                )
            ).alias("bucket"),
            "node",
            F.struct("length", remaining).alias("summary"),
        )
    )
