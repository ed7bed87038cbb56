"""Incremental table updates. Each update is written as one atomic commit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import NEAR_RADIUS
from trailgrid.functions.clock import is_workday, month_index, month_start
from trailgrid.operators.cleaning import (
    DISTINCT_POIS_SQL,
    TRACK_POINTS_SQL,
    deduplicate_fixes,
    get_poi_locations,
    filter_timestamped_fixes,
    get_new_fixes,
)
from trailgrid.plans.popularity import count_fixes_near_pois
from trailgrid.plans.sql_terms import ON_WORKDAY, within_radius_sql
from trailgrid.session import create_local_dataframe
from trailgrid.sources.ledger import CommitLog
from trailgrid.sources.lines import (
    USABLE_FIX_LINES_SQL,
    USABLE_POI_LINES_SQL,
    accepted,
    classify_fix_lines,
    classify_poi_lines,
    parse_fixes,
    rejected,
)
from trailgrid.sources.partitioned_table import PartitionedTable
from trailgrid.sources.scratch import materialize, scratch_path
from trailgrid.sources.tables import read_table


def merged_fixes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming fixes, returning one position per trajectory and timestamp.

    The incoming fix with the largest ``line_id`` takes precedence. Stored duplicates resolve to
    the smallest x, then y. ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    merge_keys = ["id", "oid", "ts"]
    position = F.struct("x", "y")
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    return (
        filter_timestamped_fixes(stored)
        .select(*merge_keys, position.alias("old"))
        .unionByName(
            filter_timestamped_fixes(incoming).select(
                *merge_keys, position.alias("new"), "line_id"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*merge_keys)
        .agg(F.min("old").alias("old"), F.max_by("new", "line_id").alias("new"))
        .select(
            *merge_keys,
            F.coalesce(new, old).alias("position"),
            outcome.alias("outcome"),
        )
        .select(*merge_keys, "position.*", "outcome")
    )


def merge_fix_lines(
    ledger: CommitLog, lines: DataFrame, initial_fixes: DataFrame
) -> DataFrame:
    """Merge raw lines into the committed fixes, or into ``initial_fixes`` on the first load.

    After the first load, only the affected month partitions are read and rewritten. The commit
    also stores the ``rejected`` lines. Returns the full table.
    """
    table = _fixes_by_month(ledger)
    version = ledger.next_entry()
    classified = materialize(classify_fix_lines(lines))
    incoming = accepted(classified, need_time=True)
    merged = merged_fixes(
        table.read(table.touched_by(incoming)) if version else initial_fixes, incoming
    )
    table.commit(
        version, merged, replace=True, rejected=rejected(classified, need_time=True)
    )
    return read_merged_fixes(ledger)


def read_merged_fixes(ledger: CommitLog) -> DataFrame:
    """Return all fixes with their ``outcome`` from the latest committed merge."""
    table = _fixes_by_month(ledger)
    latest_version = ledger.next_entry() - 1
    unchanged = table.read(before=latest_version).withColumn("outcome", F.lit("kept"))
    return table.written_by(latest_version).unionByName(unchanged)


def _fixes_by_month(ledger: CommitLog) -> PartitionedTable:
    return PartitionedTable(ledger, month_index(), ["id"])


def merge_fix_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert deliveries into the stored fixes, applying corrections and dropping duplicates."""
    ledger = CommitLog(spark, output or scratch_path(spark, "merged_fixes"))
    lines = read_table(spark, data_dir, "fix_lines")
    fixes = read_table(spark, data_dir, "fixes")
    return merge_fix_lines(ledger, lines, fixes)


MERGED_FIXES_SQL = f"""
SELECT id, oid, ts, coalesce(l.x, s.x) AS x, coalesce(l.y, s.y) AS y,
       CASE WHEN s.x IS NULL THEN 'inserted' WHEN l.x <> s.x OR l.y <> s.y THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT DISTINCT ON (id, oid, ts) * FROM ({TRACK_POINTS_SQL}) ORDER BY x, y) s
FULL JOIN (SELECT DISTINCT ON (id, oid, ts) * FROM ({USABLE_FIX_LINES_SQL})
           WHERE ts IS NOT NULL ORDER BY line_id DESC) l USING (id, oid, ts)
"""


def upsert_pois(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming POIs, returning one row per POI.

    The incoming row with the largest ``line_id`` takes precedence. POIs missing from ``incoming``
    are retained. ``outcome`` is ``added``, ``absent``, ``unchanged`` or ``changed``.
    """
    values = F.struct("tags", "x", "y")
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "absent")
        .when(new == old.withField("tags", F.nullif(old.tags, F.lit(""))), "unchanged")
        .otherwise("changed")
    )
    return (
        stored.select("poi_id", values.alias("old"))
        .unionByName(
            incoming.select("poi_id", values.alias("new"), "line_id"),
            allowMissingColumns=True,
        )
        .groupBy("poi_id")
        .agg(F.max("old").alias("old"), F.max_by("new", "line_id").alias("new"))
        .select(
            "poi_id", F.coalesce(new, old).alias("values"), outcome.alias("outcome")
        )
        .select("poi_id", "values.*", "outcome")
    )


def upsert_poi_lines(
    ledger: CommitLog, lines: DataFrame, initial_pois: DataFrame
) -> DataFrame:
    """Upsert raw lines into the committed ``pois``, or into ``initial_pois`` on the first load.

    Commits the updated ``pois`` together with the ``rejected`` lines and returns the updated POIs.
    """
    stored = ledger.latest("pois") if ledger.entries() else initial_pois
    classified = materialize(classify_poi_lines(lines))
    pois = upsert_pois(stored, accepted(classified))
    ledger.commit(ledger.next_entry(), pois=pois, rejected=rejected(classified))
    return ledger.latest("pois")


def upsert_poi_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the newer map extract into the stored POIs and report each POI's outcome."""
    ledger = CommitLog(spark, output or scratch_path(spark, "updated_pois"))
    lines = read_table(spark, data_dir, "poi_lines")
    pois = read_table(spark, data_dir, "pois")
    return upsert_poi_lines(ledger, lines, pois)


UPSERTED_POIS_SQL = f"""
SELECT poi_id, if(l.x IS NULL, s.tags, l.tags) AS tags, coalesce(l.x, s.x) AS x,
       coalesce(l.y, s.y) AS y,
       CASE WHEN s.poi_id IS NULL THEN 'added' WHEN l.poi_id IS NULL THEN 'absent'
            WHEN coalesce(l.tags, '') = coalesce(s.tags, '') AND l.x = s.x AND l.y = s.y
            THEN 'unchanged' ELSE 'changed' END AS outcome
FROM (SELECT DISTINCT * FROM pois) s
FULL JOIN (SELECT DISTINCT ON (poi_id) * FROM ({USABLE_POI_LINES_SQL}) ORDER BY line_id DESC) l
USING (poi_id)
"""


class PopularityTable:
    """Workday fix counts per POI and month, stored at ``path`` and updated idempotently.

    Each commit stores the newly counted ``fixes``, the applied ``deliveries`` and a full snapshot
    of the ``popularity`` table. Only new fixes go through the distance join.
    """

    def __init__(self, path: str, pois: DataFrame, radius: float = NEAR_RADIUS):
        self._ledger = CommitLog(pois.sparkSession, path)
        self._pois = pois
        self._radius = radius

    def exists(self) -> bool:
        return bool(self._ledger.entries())

    def create(self, fixes: DataFrame) -> None:
        """Initialize the counts from the stored fixes."""
        self._count(0, deduplicate_fixes(fixes.filter(is_workday())), deliveries=[])

    def applied_deliveries(self) -> list[int]:
        return sorted(
            {row.delivery for row in self._ledger.read("deliveries").collect()}
        )

    def apply(self, lines: DataFrame, deliveries_per_update: int | None = None) -> None:
        """Apply the pending deliveries in ``lines`` in ascending order.

        A delivery is identified by its number, line count and checksum, so it becomes pending
        again if lines are added after it was applied. By default all pending deliveries form one
        batch, so previously counted fixes are scanned only once.
        """
        fingerprint_aggs = F.count("*"), F.bit_xor(F.xxhash64("line_id", "line"))
        received = set(
            map(tuple, lines.groupBy("delivery").agg(*fingerprint_aggs).collect())
        )
        pending = sorted(
            received - set(map(tuple, self._ledger.read("deliveries").collect()))
        )
        while pending:
            batch = pending[: deliveries_per_update or len(pending)]
            is_in_batch = F.col("delivery").isin(
                [delivery_id for delivery_id, *_ in batch]
            )
            fixes = parse_fixes(lines.filter(is_in_batch)).filter(is_workday())
            new_fixes = get_new_fixes(materialize(fixes), self._ledger.read("fixes"))
            self._count(self._ledger.next_entry(), new_fixes, batch)
            pending = pending[len(batch) :]

    def read(self) -> DataFrame:
        """Return ``poi_id, month, n, n_added``; ``n_added`` is the part of ``n`` from deliveries."""
        return self._ledger.latest("popularity")

    def _count(
        self, version: int, new_fixes: DataFrame, deliveries: Sequence[tuple]
    ) -> None:
        spark = self._ledger.spark
        with self._ledger.writing(version) as staging_path:
            new_fixes.write.parquet(f"{staging_path}/fixes")
            staged_fixes = spark.read.parquet(f"{staging_path}/fixes").withColumn(
                "month", month_start()
            )
            location_counts = count_fixes_near_pois(
                self._pois, staged_fixes, self._radius, by=["month"]
            )
            n_added = F.col("nearby") if deliveries else F.lit(0).cast("long")
            counts = get_poi_locations(self._pois).join(location_counts, ["x", "y"])
            counts = counts.select(
                "poi_id", "month", F.col("nearby").alias("n"), n_added.alias("n_added")
            )
            if deliveries:
                counts = (
                    counts.unionByName(self.read())
                    .groupBy("poi_id", "month")
                    .agg(F.sum("n").alias("n"), F.sum("n_added").alias("n_added"))
                )
            counts.write.parquet(f"{staging_path}/popularity")
            applied = create_local_dataframe(
                spark, deliveries, "delivery int, n_lines bigint, checksum bigint"
            )
            applied.coalesce(1).write.parquet(f"{staging_path}/deliveries")


def refresh_poi_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the monthly popularity table if it is missing, then apply pending deliveries."""
    pois = read_table(spark, data_dir, "pois")
    table = PopularityTable(output or scratch_path(spark, "popularity"), pois)
    if not table.exists():
        table.create(read_table(spark, data_dir, "fixes"))
    table.apply(read_table(spark, data_dir, "fix_lines"))
    return table.read()


REFRESHED_POPULARITY_SQL = f"""
WITH f AS (
    SELECT id, oid, x, y, ts, bool_and(delivered) AS added
    FROM (SELECT *, false AS delivered FROM ({TRACK_POINTS_SQL})
          UNION ALL SELECT id, oid, x, y, ts, true FROM ({USABLE_FIX_LINES_SQL}))
    WHERE {ON_WORKDAY} GROUP BY ALL)
SELECT poi_id, date_trunc('month', ts)::DATE AS month, count(*) AS n,
       count(*) FILTER (added) AS n_added
FROM ({DISTINCT_POIS_SQL}) p JOIN f ON {within_radius_sql("p", "f")} GROUP BY ALL
"""
