"""Exact set-similarity self-join.

Candidate pairs are generated by prefix filtering (Xiao et al., 2008) and pruned by a bitmap filter
(Sandes et al., 2020), so the full sets are shuffled only for pairs that are very likely to match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgrid.operators.skew import balanced_join, join_summary
from trailgrid.sources.scratch import materialize

# Loosens the filters so floating-point error cannot drop a match; the final check is exact.
_EPSILON = 1e-9
_BITMAP_WORDS = 4


def find_similar_sets(
    owner_tokens: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of owners whose token sets have a Jaccard similarity >= ``threshold``.

    ``owner_tokens`` must contain distinct ``owner, token`` rows. The output columns are
    ``a, b, n_shared, similarity``, with ``a < b``. Identical sets are deduplicated before
    comparison, and two sets are compared only if they share one of their rarest tokens, so a token
    common to all owners does not cause a cross join.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    owner_tokens = materialize(owner_tokens)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token"))).getField(
        "token"
    )
    token_sets = materialize(
        join_summary(owner_tokens, owner_tokens.groupBy("token").count(), ["token"])
        .groupBy("owner")
        .agg(rarest_first.alias("tokens"), _token_bitmap())
        .filter(F.size("tokens") >= min_size)
    )
    distinct_sets = materialize(
        token_sets.drop("owner")
        .distinct()
        .withColumn("kind", F.monotonically_increasing_id())
    )
    owner_set_ids = materialize(
        token_sets.join(distinct_sets, "tokens").select("owner", "kind")
    )
    matches = materialize(_find_similar_distinct_sets(distinct_sets, threshold))

    with_owner_a = matches.join(owner_set_ids.toDF("owner_a", "kind_a"), "kind_a")
    pairs = balanced_join(
        with_owner_a, owner_set_ids.toDF("owner_b", "kind_b"), ["kind_b"]
    )
    a, b = F.col("owner_a"), F.col("owner_b")
    return pairs.filter((F.col("kind_a") != F.col("kind_b")) | (a < b)).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), "n_shared", "similarity"
    )


def _find_similar_distinct_sets(
    distinct_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return similar pairs of distinct sets, smaller set first, including self-pairs."""
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    token_sets = distinct_sets.select("kind", "tokens")

    def explode_prefixes(side: str, min_overlap: float) -> DataFrame:
        size = F.size("tokens")
        prefix = F.slice(
            "tokens", F.lit(1), (size - F.ceil(size * min_overlap) + 1).cast("int")
        )
        return distinct_sets.select(
            F.struct(size.alias("size"), "kind", "bitmap").alias(side),
            prefix.alias("prefix"),
        ).select(side, F.posexplode("prefix").alias(f"skipped_{side}", "token"))

    a, b = F.col("a"), F.col("b")
    total_size = a["size"] + b["size"]
    max_overlap = F.least(
        a["size"] - F.col("skipped_a"), b["size"] - F.col("skipped_b")
    )
    hamming_distance = sum(
        F.bit_count(a.bitmap[word].bitwiseXOR(b.bitmap[word]))
        for word in range(_BITMAP_WORDS)
    )
    candidates = (
        balanced_join(
            explode_prefixes("a", 2 * min_overlap_ratio),
            explode_prefixes("b", threshold - _EPSILON),
            ["token"],
        )
        .filter(
            (a["size"] < b["size"]) | ((a["size"] == b["size"]) & (a.kind <= b.kind))
        )
        .filter(max_overlap >= total_size * min_overlap_ratio)
        .filter(hamming_distance <= total_size * (1 - 2 * min_overlap_ratio))
        .select(a.kind.alias("kind_a"), b.kind.alias("kind_b"))
        .distinct()
    )
    n_shared = F.col("n_shared")
    return (
        candidates.join(token_sets.toDF("kind_a", "a"), "kind_a")
        .join(token_sets.toDF("kind_b", "b"), "kind_b")
        .withColumn("n_shared", F.size(F.array_intersect(a, b)).cast("long"))
        .withColumn("similarity", n_shared / (F.size(a) + F.size(b) - n_shared))
        .filter(F.col("similarity") >= threshold)
        .drop("a", "b")
    )


def _token_bitmap() -> Column:
    """Return an aggregate expression that hashes each token to one bit of a bitmap.

    The Hamming distance of two bitmaps is a lower bound on the number of differing tokens.
    """
    bit_index = f"int(pmod(xxhash64(token), {64 * _BITMAP_WORDS}))"
    words = (
        F.bit_or(
            F.expr(
                f"if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)"
            )
        )
        for word in range(_BITMAP_WORDS)
    )
    return F.array(*words).alias("bitmap")
