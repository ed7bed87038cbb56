"""Test connected components against a brute-force reference."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from trailgrid.llm import linking
from trailgrid.llm.linking import connected_groups, groups_within_buckets


def reference_roots(nodes, edges):
    components = corpus.reference_components(nodes, edges)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def group_adjacent_values(spark, members, values):
    """Group nodes that share a bucket and whose values differ by at most one."""
    members_df = corpus.table(spark, members, bucket=pa.int64(), node=pa.int64())
    return groups_within_buckets(
        members_df.withColumns({"weight": F.lit(1), "summary": F.lit(True)}),
        corpus.table(spark, values.items(), node=pa.int64(), content=pa.int64()),
        lambda a, b: a & b,
        lambda a, b: F.abs(a - b) <= 1,
    )


def test_connected_groups_handles_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(300, 300), (301, 302), (302, 301)]
    result_df = connected_groups(corpus.table(spark, edges, a=pa.int64(), b=pa.int64()))
    assert dict(result_df.collect()) == reference_roots(range(400), edges)


def test_groups_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 7)
    monkeypatch.setattr(linking, "PAIRS_PER_MEMBER", 0)
    rng = random.Random(2)
    values = {node: rng.randrange(150) for node in range(120)}
    members = [(bucket, node) for node in values for bucket in rng.sample(range(6), 2)]
    edges = [
        (a, b)
        for (bucket_a, a), (bucket_b, b) in combinations(members, 2)
        if bucket_a == bucket_b and abs(values[a] - values[b]) <= 1
    ]
    assert dict(
        group_adjacent_values(spark, members, values).collect()
    ) == reference_roots(values, edges)


def test_bucket_with_outlier_leader_is_grouped_without_enumerating_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(
        linking, "_open_pairs", lambda _: pytest.fail("pairs were listed")
    )
    values = {0: 99, **dict.fromkeys(range(1, 3000), 5)}
    result_df = group_adjacent_values(spark, [(1, node) for node in values], values)
    assert dict(result_df.collect()) == dict.fromkeys(range(2, 3000), 1)


def test_converged_components_are_excluded_from_later_iterations(spark, monkeypatch):
    edges = [*pairwise(range(100)), *((n, n + 1) for n in range(1000, 3000, 2))]
    original_staged, row_counts = linking.staged, []

    def staged_spy(df):
        staged_df = original_staged(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(linking, "staged", staged_spy)
    result_df = connected_groups(corpus.table(spark, edges, a=pa.int64(), b=pa.int64()))
    assert dict(result_df.collect()) == reference_roots(range(3000), edges)
    assert sum(row_count >= 1000 for row_count in row_counts) <= 5


def count_files_per_table(spark, monkeypatch, n_nodes):
    """Run connected components on a chain and return each staged table's file (write task) count."""
    original_staged, file_counts = linking.staged, []

    def staged_spy(df):
        staged_df = original_staged(df)
        file_counts.append(len(staged_df.inputFiles()))
        return staged_df

    monkeypatch.setattr(linking, "staged", staged_spy)
    chain_df = corpus.table(spark, pairwise(range(n_nodes)), a=pa.int64(), b=pa.int64())
    assert dict(connected_groups(chain_df).collect()) == dict.fromkeys(
        range(1, n_nodes), 0
    )
    return file_counts


def test_small_graph_uses_single_partition(spark, in_small_pieces, monkeypatch):
    assert set(count_files_per_table(spark, monkeypatch, 100)[1:]) == {1}


def test_large_graph_stays_distributed_until_few_edges_remain(
    spark, in_small_pieces, monkeypatch
):
    monkeypatch.setattr(linking, "FEW_LINKS", 50)
    file_counts = count_files_per_table(spark, monkeypatch, 200)
    assert min(file_counts[:4] + file_counts[-2:]) > 1
    assert 1 in file_counts


def test_resolved_groups_are_not_relinked_in_later_leader_rounds(spark, monkeypatch):
    # Two groups in one bucket need several leader rounds; the 1,000 pairs resolve in the first.
    values = {node: 5 * (node % 2) for node in range(200)}
    members = [(0, node) for node in values] + [
        (node // 2, node) for node in range(1000, 3000)
    ]
    values |= dict.fromkeys(range(1000, 3000), 50)
    edge_counts = []

    def connected_groups_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_groups(edges_df)

    monkeypatch.setattr(linking, "connected_groups", connected_groups_spy)
    expected = {node: node % 2 for node in range(2, 200)}
    expected |= {node + 1: node for node in range(1000, 3000, 2)}
    assert sorted(group_adjacent_values(spark, members, values).collect()) == sorted(
        expected.items()
    )
    assert len(edge_counts) > 1
    assert sum(edge_counts) == len(expected)
