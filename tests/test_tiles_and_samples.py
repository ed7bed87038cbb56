"""Tests for tiling and sampling invariants, since neither has a single correct output."""

import math
from collections import Counter
from itertools import combinations

import pytest

from tests.support import read_csv_lines, create_df, run_duckdb_query, collect_rows
from trailgrid.model import Box, Circle
from trailgrid.plans.inspection import sample_bernoulli, sample_with_replacement
from trailgrid.plans.tiles import (
    sampled_tile_profile,
    spatial_tiles,
    tile_mbrs,
    tile_rectangles,
    write_tile_profile,
)
from trailgrid.sources.lines import read_lines
from trailgrid.sources.tables import read_table
from trailgrid.sources.tile_store import TileStore

VALID_POSITION_FILTER = "WHERE isfinite(x) AND isfinite(y)"


def assert_balanced_tiling(tiles, points, max_tiles):
    """Assert that the tiles are disjoint, balanced and cover all points.

    Each row of ``tiles`` is ``tile_id, min_x, max_x, min_y, max_y, n``.
    """
    max_ties = max(max(Counter(axis).values()) for axis in zip(*points))
    assert sum(tile[-1] for tile in tiles) == len(points)
    for tile_id, x0, x1, y0, y1, n in tiles:
        assert 0 <= tile_id < max_tiles
        assert n == sum(x0 <= x <= x1 and y0 <= y <= y1 for x, y in points)
        assert n <= 1.25 * len(points) / max_tiles + 2 * max_ties
    for (_, *a, _), (_, *b, _) in combinations(tiles, 2):
        assert a[1] < b[0] or b[1] < a[0] or a[3] < b[2] or b[3] < a[2]


def read_numeric_rows(directory):
    return [tuple(map(float, line.split(","))) for line in read_csv_lines(directory)]


def test_file_sample_is_independent_of_input_split_size(spark, tmp_path):
    lines = [f"1,1,{n},{n % 50},\n" for n in range(3000)] + ["1,1,-5,-5,\n"] * 2000
    (tmp_path / "fixes.csv").write_text("".join(lines))

    def sample_points(split_bytes):
        session = spark.newSession()
        output_dir = tmp_path / str(split_bytes)
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        write_tile_profile(
            read_lines(session, f"{tmp_path}/fixes.csv"), str(output_dir)
        )
        return Counter(read_numeric_rows(output_dir / "points"))

    sample_counts = sample_points(10_000)
    assert sample_counts == sample_points(1_000_000)
    assert sample_counts[-5, -5] == pytest.approx(200, abs=60)


def test_tile_store_prunes_partitions_and_expands_bounds_on_append(spark, tmp_path):
    fixes = [(1, 1, float(x), float(y), None) for x in range(20) for y in range(20)]
    TileStore(spark, f"{tmp_path}/store").create(
        create_df(spark, "fixes", fixes), columns=4, rows=4
    )

    def get_scanned_tiles(df):
        return {path.split("/")[-2] for path in df.inputFiles()}

    store = TileStore(spark.newSession(), f"{tmp_path}/store")
    assert len(get_scanned_tiles(store.read_box(Box(0, 0, 5, 4)))) == 2
    assert len(get_scanned_tiles(store.read_circle(Circle(7, 7, 3)))) == 5
    assert store.read_box(Box(100, 100, 200, 200)).isEmpty()

    store, outlier = TileStore(spark, f"{tmp_path}/store"), (2, 2, 150.0, 150.0, None)
    for _ in range(2):
        store.append(create_df(spark, "fixes", [outlier, outlier, fixes[0]]))
    assert collect_rows(store.read_box(Box(100, 100, 200, 200))) == [outlier]
    assert max(collect_rows(store.tiles())) == (15, 15.0, 150.0, 15.0, 150.0, 26)
    assert sum(tile.n for tile in store.tiles().collect()) == 401
    with pytest.raises(FileExistsError):
        store.create(create_df(spark, "fixes", fixes))


def test_bernoulli_sample_keeps_expected_fraction_per_object(spark, medium_data):
    fix_counts = Counter(
        map(repr, collect_rows(read_table(spark, medium_data, "fixes")))
    )
    sample = collect_rows(sample_bernoulli(spark, medium_data))
    assert Counter(map(repr, sample)) <= fix_counts
    sample_counts_by_oid = Counter(row[1] for row in sample)
    for oid, n in run_duckdb_query(
        medium_data, "SELECT oid, count(*) FROM fixes GROUP BY oid"
    ).fetchall():
        assert abs(sample_counts_by_oid[oid] - 0.1 * n) <= 6 * math.sqrt(0.09 * n) + 1


def test_sample_with_replacement_follows_poisson_distribution(spark, large_data):
    n_rows = read_table(spark, large_data, "fixes").count()
    draw_histogram = Counter(
        Counter(
            map(repr, collect_rows(sample_with_replacement(spark, large_data)))
        ).values()
    )
    assert sum(
        n_draws * frequency for n_draws, frequency in draw_histogram.items()
    ) == pytest.approx(0.1 * n_rows, rel=0.03)
    assert 0.003 < draw_histogram[2] / n_rows < 0.007
    assert draw_histogram[3]
