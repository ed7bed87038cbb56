"""Tests that table updates are idempotent and recover from interruptions."""

from types import SimpleNamespace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    stopping_before_commit,
)
from trailgrid.functions.clock import month_index
from trailgrid.operators.cleaning import build_time_range_filter
from trailgrid.plans import tiles, updates
from trailgrid.session import create_local_dataframe
from trailgrid.sources import partitioned_table
from trailgrid.sources.folders import exists
from trailgrid.sources.keyed_table import KeyedTable
from trailgrid.sources.ledger import CommitLog
from trailgrid.sources.scratch import materialize, scratch_path, scratch_scope
from trailgrid.sources.tables import read_table
from trailgrid.streaming.history import DeduplicationStore

MONTH_SECONDS = 31 * 24 * 3600


@pytest.mark.parametrize(
    ("job", "read", "settled"),
    [
        (updates.merge_fix_deliveries, updates.read_merged_fixes, {"kept"}),
        (
            updates.upsert_poi_extract,
            lambda commit_log: commit_log.latest("pois"),
            {"unchanged", "absent"},
        ),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, awkward_data, tmp_path, job, read, settled
):
    initial_rows = collect_rows(job(spark, awkward_data, str(tmp_path)))
    with stopping_before_commit(entry=1):
        job(spark, awkward_data, str(tmp_path))
    commit_log = CommitLog(spark, str(tmp_path))
    assert_same_rows(read(commit_log), initial_rows)
    assert {"bad_shape", "bad_id"} <= {
        row.status for row in commit_log.latest("rejected").collect()
    }

    rerun_rows = collect_rows(job(spark, awkward_data, str(tmp_path)))
    assert_same_rows(
        [row[:-1] for row in rerun_rows], [row[:-1] for row in initial_rows]
    )
    assert {row[-1] for row in rerun_rows} == settled


def test_popularity_table_applies_deliveries_incrementally(
    spark, awkward_data, tmp_path
):
    lines_df = read_table(spark, awkward_data, "fix_lines")
    table = updates.PopularityTable(
        str(tmp_path), read_table(spark, awkward_data, "pois")
    )
    table.create(read_table(spark, awkward_data, "fixes"))
    with stopping_before_commit(entry=2):
        table.apply(lines_df, deliveries_per_update=1)
    assert table.applied_deliveries() == [1]

    for _ in range(2):
        table.apply(lines_df, deliveries_per_update=2)
    assert table.applied_deliveries() == [1, 2, 3, 4]
    table.apply(lines_df.withColumn("delivery", lines_df.delivery + 10))
    assert_matches_sql(table.read(), awkward_data, updates.REFRESHED_POPULARITY_SQL)


def test_delivery_split_across_updates_is_fully_counted(spark, awkward_data, tmp_path):
    lines_df = read_table(spark, awkward_data, "fix_lines")
    table = updates.PopularityTable(
        str(tmp_path), read_table(spark, awkward_data, "pois")
    )
    table.create(read_table(spark, awkward_data, "fixes"))
    table.apply(lines_df.filter("delivery < 4 OR line_id % 2 = 0"))
    table.apply(lines_df)
    assert_matches_sql(table.read(), awkward_data, updates.REFRESHED_POPULARITY_SQL)


def test_merge_rewrites_only_affected_month_partition(spark, tmp_path):
    existing_df = create_df(
        spark, "fixes", [(1, 1, 0.0, 0.0, at(n * MONTH_SECONDS)) for n in range(5)]
    )
    commit_log = CommitLog(spark, str(tmp_path))
    for line_id, month in enumerate([7, 2]):
        lines_df = create_df(
            spark, "fix_lines", [(line_id, 1, f"1,1,5,5,{at(month * MONTH_SECONDS)}")]
        )
        merged_df = updates.merge_fix_lines(commit_log, lines_df, existing_df)
    assert [row.outcome for row in merged_df.orderBy("ts").collect()] == [
        "updated" if n == 2 else "kept" for n in range(6)
    ]
    assert sum(commit_log.folder(1) in path for path in merged_df.inputFiles()) == 1


def test_deduplication_store_prunes_partitions_and_compacts_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned_table, "FOLDERS_PER_COMPACTION", 2)
    store = DeduplicationStore(spark, str(tmp_path), "id", month_index())
    old_fixes = [(1, 1, 0.0, 0.0, at(n * MONTH_SECONDS)) for n in range(4)]
    recent_fixes = [(1, 1, 0.0, 0.0, at(9 * MONTH_SECONDS + n)) for n in range(6)]
    for batch_id, fix in enumerate(recent_fixes):
        batch_df = create_df(spark, "fixes", recent_fixes[: batch_id + 1] + old_fixes)
        assert_same_rows(
            store.add(batch_df, batch_id), [fix] + old_fixes * (batch_id == 0)
        )

    related_df = store.related(create_df(spark, "fixes", recent_fixes[:1]))
    assert_same_rows(related_df, recent_fixes)
    assert len({path.split("/")[-2] for path in related_df.inputFiles()}) == 1
    assert len(related_df.inputFiles()) == 3
    assert_same_rows(store.table.read(), old_fixes + recent_fixes)


def test_time_range_filter_skips_gaps_between_incoming_timestamps(spark):
    existing_rows = [
        (1, 1, 0.0, 0.0, ts)
        for ts in (None, *(at(n * MONTH_SECONDS) for n in range(5)))
    ]
    incoming_rows = [existing_rows[0], existing_rows[1], existing_rows[5]]
    time_filter = build_time_range_filter(create_df(spark, "fixes", incoming_rows))
    assert_same_rows(
        create_df(spark, "fixes", existing_rows).filter(time_filter), incoming_rows
    )


def test_interrupted_tile_store_append_succeeds_on_retry(spark, awkward_data, tmp_path):
    with stopping_before_commit(entry=1):
        tiles.tiled_store_append(spark, awkward_data, str(tmp_path))
    result_df = tiles.tiled_store_append(spark, awkward_data, str(tmp_path))
    assert_matches_sql(result_df, awkward_data, tiles.DELIVERED_FIXES_IN_CENTRE_SQL)


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], snapshot_every=3
    )
    assert table.read().isEmpty()
    changesets = [
        ({1: "a", 2: "b", 3: "c"}, [9]),
        ({1: None}, [2]),
        ({2: "back", 3: "replaced"}, [3]),
        ({4: "d"}, [1]),
        ({}, [4]),
        ({1: "again"}, []),
    ]
    expected = {}
    for version, (upserts, deleted_keys) in enumerate(changesets):
        upserts_df = create_local_dataframe(
            spark, list(upserts.items()), "key int, value string"
        )
        table.update(
            version,
            upserts_df,
            create_local_dataframe(spark, [(key,) for key in deleted_keys], "key int"),
        )
        assert_same_rows(table.read(before=version), expected.items())
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert_same_rows(table.read(), expected.items())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = materialize(spark.range(3)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in path
        assert exists(spark, path)
    assert not exists(spark, path)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
