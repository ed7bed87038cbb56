"""Tests for the reusable operators, using brute-force Python implementations as a reference."""

import math
import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, collect_rows
from trailgrid.city import CITY_CENTRE
from trailgrid.functions.curve import with_hilbert_index
from trailgrid.model import Box, Circle, Season
from trailgrid.operators.grid import join_segments_to_points, join_within_radius
from trailgrid.operators.nearest import find_nearest_sites
from trailgrid.operators.ranking import add_global_rank
from trailgrid.operators.sequence import fixes_in_sequence
from trailgrid.operators.skew import join_summary, plan_join
from trailgrid.plans.traffic import count_trajectories_per_hour
from trailgrid.session import create_local_dataframe
from trailgrid.sources.tables import read_table


def generate_lattice_points(count, seed, reach=15):
    rng = random.Random(seed)
    return [
        (n, *(20.0 * rng.randint(-reach, reach) for _ in "xy")) for n in range(count)
    ]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_distance_join_emits_matches_contiguously_per_right_row(spark):
    left_df, right_df = (
        create_local_dataframe(
            spark,
            generate_lattice_points(count, seed=count),
            "n int, x double, y double",
        )
        for count in (150, 300)
    )
    right_ids = [
        row.n for row in join_within_radius(left_df, right_df, 100.0).collect()
    ]
    assert len(right_ids) > 1000
    assert len(list(groupby(right_ids))) == len(set(right_ids))


def test_segment_join_matches_each_nearby_point_once(spark):
    rng = random.Random(5)
    points = [
        (n, rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) for n in range(600)
    ]
    vertices = [
        complex(x, y) for _, x, y in generate_lattice_points(30, seed=6, reach=150)
    ]
    segments = [
        *pairwise(vertices),
        (500 - 2000j, 500 + 2000j),
        (-2000 + 0j, 2000 + 0j),
        (0j, 0j),
    ]

    def distance_to_segment(p, a, b):
        fraction = min(max(((p - a) / (b - a)).real, 0), 1) if a != b else 0
        return abs(p - a - (b - a) * fraction)

    segment_rows = [
        (n, a.real, a.imag, b.real, b.imag) for n, (a, b) in enumerate(segments)
    ]
    joined_df = join_segments_to_points(
        create_local_dataframe(
            spark,
            segment_rows,
            "segment int, x double, y double, end_x double, end_y double",
        ),
        create_local_dataframe(spark, points, "n int, at_x double, at_y double"),
        150.0,
        "at_",
    )
    assert_same_rows(
        joined_df.select("segment", "n"),
        [
            (segment_id, n)
            for segment_id, endpoints in enumerate(segments)
            for n, x, y in points
            if distance_to_segment(complex(x, y), *endpoints) <= 150
        ],
    )


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_nearest_sites_match_brute_force_across_scales(spark, k):
    rng = random.Random(k)

    def generate_points(count):
        scales = rng.choices([1e2, 1e4, 1e6, 9e7], k=count)
        return [
            (rng.uniform(-scale, scale), rng.uniform(-scale, scale)) for scale in scales
        ]

    probes = generate_points(60)
    sites = [(n, *p) for n, p in enumerate(generate_points(150) + [(0.0, 0.0)] * 9)]
    expected = [
        (*probe, rank, n, distance)
        for probe in probes
        for rank, (distance, n) in enumerate(
            sorted((math.dist(probe, s[1:]), s[0]) for s in sites)[:k], 1
        )
    ]
    probes_df = create_local_dataframe(spark, probes, "x double, y double")
    sites_df = create_local_dataframe(spark, sites, "n bigint, x double, y double")
    assert_same_rows(find_nearest_sites(probes_df, sites_df, "n", k), expected)


def test_plan_join_splits_hot_key_evenly(spark):
    def create_skewed_df(value_col):
        key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
        return spark.range(90_000).select(
            key.alias("key"), F.col("id").alias(value_col)
        )

    join_plan = plan_join(create_skewed_df("a"), create_skewed_df("b"), ["key"])
    left_df, right_df = (
        df.groupBy(*join_plan.keys).count() for df in (join_plan.left, join_plan.right)
    )
    pair_count = left_df["count"] * right_df["count"]
    max_pairs, total_pairs = (
        left_df.join(right_df, join_plan.keys)
        .agg(F.max(pair_count), F.sum(pair_count))
        .first()
    )
    assert total_pairs == 30_000**2 + 60_000
    assert max_pairs < total_pairs / 5


def test_join_summary_uses_aqe_skew_join_for_hot_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_consecutive_hilbert_indices_are_adjacent_cells(spark):
    cells_df = spark.range(256 * 256).selectExpr(
        "id div 256 - 128 AS x", "id % 256 - 128 AS y"
    )
    ordered_cells = collect_rows(
        with_hilbert_index(cells_df, "place", 1.0, bits=8)
        .orderBy("place")
        .drop("place")
    )
    assert {math.dist(a, b) for a, b in pairwise(ordered_cells)} == {1.0}


def test_global_rank_has_no_gaps_between_partitions(spark):
    ranked_df = add_global_rank(
        spark.range(400_000).withColumn("pad", F.rand(1)), [F.desc("id")]
    )
    assert len(ranked_df.inputFiles()) > 1
    assert ranked_df.filter(F.col("rank") != 399_999 - F.col("id")).isEmpty()


def test_circle_bounding_box_filter_is_pushed_down(spark, small_data, capsys):
    plan = get_query_plan(
        count_trajectories_per_hour(read_table(spark, small_data, "fixes")), capsys
    )
    assert f"GreaterThanOrEqual(x,{CITY_CENTRE.bounds.min_x})" in plan


def test_distance_join_is_equi_join_without_python_udfs(spark, small_data, capsys):
    tables = (read_table(spark, small_data, name) for name in ("pois", "fixes"))
    plan = get_query_plan(
        join_within_radius(*tables, 100.0).select("poi_id", "id"), capsys
    )
    assert "SortMergeJoin" in plan
    assert not any(
        term in plan
        for term in ("NestedLoop", "Cartesian", "Broadcast", "Arrow", "tags")
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: Box(1, 0, 0, 1),
        lambda: Box(0, 0, math.nan, 1),
        lambda: Circle(0, 0, 0),
        lambda: Circle(0, 0, math.inf),
        lambda: Season(()),
        lambda: Season((2008,), 7, 6),
    ],
)
def test_invalid_shapes_and_seasons_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
