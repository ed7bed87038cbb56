"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import corpus
from trailgrid.llm import chosen_path, jaccard_join
from trailgrid.llm.chosen_path import ChosenPathPlan
from trailgrid.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes


def reference_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def brute_force_classes(rows):
    """Return the expected ``doc_id, class_id, class_size, n_links`` tuples as a Counter."""
    shingles = [reference_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (
            rows[node][0],
            corpus.min_non_null_id(rows[n][0] for n in component),
            len(component),
            degrees[node],
        )
        for node, component in corpus.reference_components(
            range(len(rows)), edges
        ).items()
    )


def test_matches_brute_force_on_sample_data(spark, medium_data):
    actual = near_duplicate_classes(spark, medium_data).collect()
    assert Counter(map(tuple, actual)) == brute_force_classes(
        corpus.load_sample_rows(medium_data)
    )


def test_skewed_clusters_and_edge_cases_with_reduced_limits(
    spark, monkeypatch, in_small_pieces
):
    monkeypatch.setattr(chosen_path, "BRUTE_FORCE_SETS", 30)
    monkeypatch.setattr(chosen_path, "EXPECTED_DEPTH", 1)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 20)
    rng = random.Random(1)
    base, passage, long_text = (corpus.generate_text(rng, n) for n in (150, 60, 50_000))
    texts = [
        corpus.replace_random_words(rng, base, rng.randrange(4)) for _ in range(150)
    ]
    texts += [f"{passage} {corpus.generate_text(rng, 30)}" for _ in range(60)]
    texts += [
        long_text,
        corpus.replace_random_words(rng, long_text, 100),
        corpus.replace_random_words(rng, long_text, 2000),
    ]
    # A transitive chain: adjacent texts share exactly 8 of 10 shingles; other pairs share fewer.
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 13)) for start in range(12)
    ]
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS, (None, base.upper())]
    actual = jaccard_join.jaccard_join(corpus.table(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_classes(rows)


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(2)
    text = corpus.generate_text(rng, 200)
    rows = [
        (5, text),
        (3, corpus.replace_random_words(rng, text, 1)),
        (None, text),
        *corpus.EDGE_CASE_ROWS,
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    records = corpus.collect_records(drop_near_duplicates(docs))
    corpus.assert_conflicting_columns_unchanged(records)
    expected_ids = [3, 9001, 9004, None, 9005, 9006, 9006, -7]
    assert Counter(record["doc_id"] for record in records) == Counter(expected_ids)


def test_empty_input(spark, tmp_path):
    assert (
        near_duplicate_classes(spark, corpus.write_documents(tmp_path, [])).collect()
        == []
    )


def test_run_count_increases_with_depth_and_recall():
    assert (
        ChosenPathPlan(0.8, 0.9).runs(4)
        < ChosenPathPlan(0.8, 0.999).runs(4)
        < ChosenPathPlan(0.8, 0.999).runs(8)
    )
    assert ChosenPathPlan(1.0, 0.999).runs(8) == 1
    with pytest.raises(ValueError):
        ChosenPathPlan(0.8, 1.0)


def test_shingling_uses_bounded_batch_sizes(spark, monkeypatch):
    # 4 MB of synthetic texts in a single partition, plus a duplicate of the first.
    texts = [" ".join(f"w{n}x{i}" for i in range(1000)) for n in range(450)]
    original_shingle_sets = jaccard_join.shingle_sets
    original_byte_slices = jaccard_join.byte_slices

    def checked_byte_slices(batch, max_bytes):
        assert batch.nbytes < 2_200_000
        return original_byte_slices(batch, max_bytes)

    def checked_shingle_sets(batch_slice, width):
        assert batch_slice.nbytes < 600_000
        return original_shingle_sets(batch_slice, width)

    monkeypatch.setattr(jaccard_join, "byte_slices", checked_byte_slices)
    monkeypatch.setattr(jaccard_join, "shingle_sets", checked_shingle_sets)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    deduped_df = drop_near_duplicates(
        corpus.table(spark, enumerate([*texts, texts[0]])).repartition(1)
    )
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == list(
        range(450)
    )
    assert spark.conf.get(conf_key) == original_value
