"""Tests for SpotSigs fingerprints against a pure-Python reference that uses unhashed words."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm import corpus
from trailgrid.llm.documents import join_results
from trailgrid.llm.fingerprints import (
    ANCHOR_WORDS,
    LONG_SPAN_LENGTH,
    fingerprint_classes,
    format_fingerprint,
    jaccard_similarity,
    spot_signatures,
)


def reference_spot_signatures(text, chain=3, distance=1):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    anchors, signatures = set(ANCHOR_WORDS), set()
    for index, word in enumerate(words):
        if word in anchors:
            content_words = [
                other for other in words[index + 1 : index + 60] if other not in anchors
            ]
            if chain_words := content_words[distance - 1 :: distance][:chain]:
                signatures.add((word, *chain_words))
    shingles = [
        tuple(words[i : i + chain * distance + 1 : distance]) for i in range(len(words))
    ]
    if len(set(shingles)) > 2 * (chain + 1) * len(signatures):
        signatures.update(shingles)
    starts = [
        i
        for i, (a, b) in enumerate(pairwise(words))
        if a in anchors and b not in anchors
    ]
    for start, end in pairwise([-1, *starts, len(words)]):
        if len(span := shingles[start + 1 : end]) >= LONG_SPAN_LENGTH:
            signatures.update(span)
    return signatures or {text or ""}


def jaccard(a, b):
    n_shared = len(a & b)
    return n_shared / (len(a) + len(b) - n_shared)


@pytest.mark.parametrize("shape", [{}, {"chain": 2, "distance": 2}])
def test_jaccard_similarity_matches_reference(spark, shape):
    rng = random.Random(1)
    texts = [
        corpus.generate_text(rng, n, lang)
        for lang in corpus.SYLLABLES
        for n in (4, 50, 20_000)
    ]
    pairs = [(text, corpus.replace_random_words(rng, text, 3)) for text in texts]
    pairs += combinations(
        [*(text for _, text in corpus.EDGE_CASE_ROWS), "the the of", "ends with the"], 2
    )
    pairs_df = corpus.table(spark, pairs, a=pa.string(), b=pa.string())
    pairs_df = pairs_df.withColumns(
        {f"{n}_spots": spot_signatures(F.col(n), **shape) for n in "ab"}
    )
    a_spots = F.col("a_spots")
    b_spots = F.col("b_spots")
    result_cols = (
        jaccard_similarity(a_spots, b_spots),
        jaccard_similarity(a_spots, b_spots, 0.7),
        format_fingerprint(a_spots),
    )
    for a, b, similarity, pruned, formatted in pairs_df.select(
        "a", "b", *result_cols
    ).collect():
        assert similarity == pytest.approx(
            jaccard(
                reference_spot_signatures(a, **shape),
                reference_spot_signatures(b, **shape),
            )
        )
        assert pruned == similarity or pruned == 0 and similarity < 0.7
        assert len(formatted) == 12 * len(reference_spot_signatures(a, **shape))


def test_boilerplate_without_anchor_words_does_not_change_fingerprint(spark):
    article = "The mayor opened a bridge over the river Ember yesterday"
    docs = corpus.table(
        spark, [(1, article), (2, f"Home | News | Login\n{article.upper()}!\nImprint")]
    )
    assert docs.select(spot_signatures(F.col("text"))).distinct().count() == 1


def test_shared_line_does_not_dominate_similarity_when_anchors_are_sparse(spark):
    # The lists, tables and footer are synthetic test data.
    footer = "This page is part of the example catalogue"
    article = corpus.generate_text(random.Random(3), 400)
    bolts, seeds = (
        " ".join(f"{item}{n}" for n in range(200)) for item in ("bolt", "seed")
    )
    tables = (
        "\n".join(f"the price per unit {item}{n}" for n in range(50)) for item in "xy"
    )
    dissimilar_pairs = [
        (f"{bolts}\n{footer}", f"{seeds}\n{footer}"),
        (f"{bolts}\n{article}", f"{seeds}\n{article}"),
        (f"{footer}\n{'und ' * 100}", f"{footer}\n{'les ' * 100}"),
        tuple(tables),
    ]
    similar_pairs = [
        (bolts, f"{bolts}\n{footer}"),
        (bolts, bolts.replace("bolt100", "the")),
    ]
    pairs_df = corpus.table(
        spark, dissimilar_pairs + similar_pairs, a=pa.string(), b=pa.string()
    )
    signatures_df = pairs_df.withColumns(
        {f"{n}_spots": spot_signatures(F.col(n)) for n in "ab"}
    )
    scored_df = signatures_df.select(
        "a", "b", jaccard_similarity(F.col("a_spots"), F.col("b_spots"))
    )
    similarities = {(a, b): value for a, b, value in scored_df.collect()}
    assert max(similarities[pair] for pair in dissimilar_pairs) < 0.4
    assert min(similarities[pair] for pair in similar_pairs) > 0.9


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_clusters_match_brute_force(spark, small_data, threshold):
    rng = random.Random(2)
    base = corpus.generate_text(rng, 300)
    texts = [
        corpus.replace_random_words(rng, base, rng.randrange(25)) for _ in range(60)
    ]
    texts += [" ".join(base.split()[:length]) for length in range(20, 300, 17)]
    rows = [
        *corpus.load_sample_rows(small_data),
        *enumerate(texts, 1000),
        *corpus.EDGE_CASE_ROWS,
    ]
    signatures = [reference_spot_signatures(text) for _, text in rows]
    nodes = range(len(rows))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if jaccard(signatures[a], signatures[b]) >= threshold
    ]

    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    records = corpus.collect_records(
        join_results(docs, fingerprint_classes(docs, threshold))
    )
    corpus.assert_conflicting_columns_unchanged(records)
    assert Counter(
        (r["doc_id"], r["class_id"], r["class_size"]) for r in records
    ) == Counter(
        (
            rows[node][0],
            corpus.min_non_null_id(rows[n][0] for n in component),
            len(component),
        )
        for node, component in corpus.reference_components(nodes, edges).items()
    )


def test_empty_input(spark):
    assert fingerprint_classes(corpus.table(spark, [])).collect() == []
