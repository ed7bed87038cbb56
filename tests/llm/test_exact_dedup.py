"""Tests for exact deduplication against the reference SQL in DuckDB."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from trailgrid.llm import exact_dedup
from trailgrid.llm.exact_dedup import (
    EXACT_COPIES_SQL,
    drop_exact_duplicates,
    exact_copies,
)

LONG_TEXT = "long text " * 100_000
ROWS = [
    *corpus.EDGE_CASE_ROWS,
    *(
        (id_, "a hot" + " \t\n\x0b\x0c\r"[: id_ % 6 + 1] + "text")
        for id_ in range(700, 100, -1)
    ),
    *enumerate(
        ["a hot text ", " a hot text", "A hot text", "a hot\u00a0text", "a hot\x1ctext"]
    ),
    *[
        (20, LONG_TEXT + "a"),
        (21, LONG_TEXT + "b"),
        (19, LONG_TEXT + " a"),
        (None, "a hot text"),
    ],
]


def assert_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_COPIES_SQL)
    actual = exact_copies(spark, data_dir)
    assert actual.columns == expected.columns
    assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())


def test_matches_reference_sql_on_sample_data(spark, medium_data):
    assert_matches_reference_sql(spark, medium_data)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_matches_reference_sql_on_edge_cases(spark, tmp_path, in_small_pieces, rows):
    assert_matches_reference_sql(spark, corpus.write_documents(tmp_path, rows))


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, tmp_path, in_small_pieces, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "SPLITTER_BYTES", 1)
    monkeypatch.setattr(F, "xxhash64", lambda content: F.length(content).cast("bigint"))
    rows = [(id_, f"text {id_ % 7}") for id_ in range(300)]
    assert_matches_reference_sql(spark, corpus.write_documents(tmp_path, rows))


def test_hot_key_is_spread_across_partitions(spark, in_small_pieces):
    sorted_df = exact_dedup._sort_by_content(corpus.table(spark, ROWS))
    partition_ids = sorted_df.filter(F.col("content") == b"a hot text").select(
        F.shiftright("position", 33)
    )
    assert len(set(partition_ids.collect())) == 3


def test_keeps_one_row_per_duplicate_group(spark):
    docs = corpus.with_conflicting_columns(corpus.table(spark, ROWS))
    records = corpus.collect_records(drop_exact_duplicates(docs))
    corpus.assert_conflicting_columns_unchanged(records)
    expected_ids = [
        9001,
        9003,
        9004,
        None,
        9005,
        9006,
        9006,
        -7,
        101,
        0,
        1,
        2,
        3,
        4,
        19,
        21,
    ]
    assert Counter(record["doc_id"] for record in records) == Counter(expected_ids)
