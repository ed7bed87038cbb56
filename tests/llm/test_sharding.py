"""Test k-d tree sharding against its invariants and a known tree."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm import corpus
from trailgrid.llm.documents import read_documents
from trailgrid.llm.sharding import assign_shards, document_shards, write_shards


def group_by_shard(records):
    shards = defaultdict(list)
    for record in records:
        shards[record["shard"]].append(record)
    for members in shards.values():
        assert sorted(member["slot"] for member in members) == list(range(len(members)))
    return shards


def test_shard_sizes_are_balanced_despite_duplicate_skew(
    spark, medium_data, tmp_path, in_small_pieces
):
    duplicates = [(2000 + n // 2, "copy " * 200) for n in range(600)]
    sample = [row for row in corpus.load_sample_rows(medium_data) if len(row[1]) < 3000]
    rows = [*sample, *duplicates, *corpus.EDGE_CASE_ROWS]
    records = corpus.collect_records(
        document_shards(spark, corpus.write_documents(tmp_path, rows))
    )

    encoded = [(id_, (text or "").encode()) for id_, text in rows]
    assert Counter(
        (r["doc_id"], r["size"], r["text_crc32"]) for r in records
    ) == Counter((id_, len(data) + 8, zlib.crc32(data)) for id_, data in encoded)
    shards = group_by_shard(records)
    sizes = [record["size"] for record in records]
    assert sorted(shards) == list(range(24))
    for members in shards.values():
        assert abs(sum(member["size"] for member in members) - sum(sizes) / 24) <= max(
            sizes
        )

    shards_by_text = defaultdict(list)
    for record in records:
        shards_by_text[record["text_crc32"], record["size"]].append(record["shard"])
    small_groups = [
        shard_ids
        for (_, size), shard_ids in shards_by_text.items()
        if size * len(shard_ids) <= max(sizes)
    ]
    assert any(len(shard_ids) > 1 for shard_ids in small_groups)
    assert all(len(set(shard_ids)) == 1 for shard_ids in small_groups)


def test_uniform_grid_is_partitioned_into_squares(spark):
    cells = [(x, y * 1000.0, 10) for x in range(16) for y in range(16)]
    grid_df = corpus.table(spark, cells, x=pa.int32(), y=pa.float64(), size=pa.int64())
    shards = group_by_shard(
        corpus.collect_records(
            assign_shards(grid_df, "size", ["x", "y"], target_bytes=160)
        )
    )
    assert len(shards) == 16
    for members in shards.values():
        assert len({(member["x"] // 4, member["y"] // 4000) for member in members}) == 1


def test_handles_edge_case_values_and_conflicting_columns(spark):
    rows = [
        (value, kind, 5, "old")
        for value in (None, math.nan, math.inf, 1.0)
        for kind in (None, "a")
    ]
    rows = rows * 3 + [(2.0, "b", None, "old"), (3.0, "b", -4, "old")]
    types = {
        "value": pa.float64(),
        "kind": pa.string(),
        "size": pa.int64(),
        "shard": pa.string(),
    }
    edge_case_df = corpus.with_conflicting_columns(corpus.table(spark, rows, **types))
    records = corpus.collect_records(
        assign_shards(edge_case_df, "size", ["value", "kind"], shards=3)
    )
    corpus.assert_conflicting_columns_unchanged(records)
    assert len(records) == len(rows)
    assert [
        sum(m["size"] == 5 for m in members)
        for members in group_by_shard(records).values()
    ] == [8] * 3


def test_oversized_row_gets_its_own_shard(spark):
    df = corpus.table(
        spark, [(1, 10**12), (2, 1), (3, 1)], x=pa.int64(), size=pa.int64()
    )
    shard_by_x = {
        row.x: row.shard for row in assign_shards(df, "size", ["x"], shards=2).collect()
    }
    assert shard_by_x == {1: 0, 2: 1, 3: 1}


def test_write_shards_writes_every_row_once(spark, tmp_path):
    docs_df = read_documents(
        spark, corpus.write_documents(tmp_path, corpus.EDGE_CASE_ROWS * 2)
    )
    write_shards(
        corpus.with_conflicting_columns(docs_df), f"{tmp_path}/shards", shards=2
    )
    records = corpus.collect_records(spark.read.parquet(f"{tmp_path}/shards"))
    corpus.assert_conflicting_columns_unchanged(records)
    assert Counter((r["doc_id"], r["text"]) for r in records) == Counter(
        corpus.EDGE_CASE_ROWS * 2
    )
    assert sorted(group_by_shard(records)) == [0, 1]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        document_shards(spark, corpus.write_documents(tmp_path, []), shards=2).collect()
        == []
    )


@pytest.mark.parametrize(
    "sizing", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}]
)
def test_rejects_invalid_sizing_options(spark, sizing):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), "id", ["id"], **sizing)
