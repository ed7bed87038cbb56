"""Trajectory start and end quadrants in a bounding box. Fixes outside it are filtered out first.

In this module, trajectories are keyed by ``id`` alone, regardless of ``oid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, get_quadrant_split
from trailgrid.functions.geometry import in_box, point, quadrant
from trailgrid.model import FIX_ORDER, Box
from trailgrid.operators.sequence import ends
from trailgrid.plans.sql_terms import IN_CITY, QUADRANT
from trailgrid.sources.lines import USABLE_FIX_LINES_SQL, parse_fixes
from trailgrid.sources.scratch import scratch_path
from trailgrid.sources.tables import read_table


def clip_fixes_to_box(fixes: DataFrame, box: Box) -> DataFrame:
    """Return the fixes inside ``box`` that have a non-null timestamp."""
    return fixes.filter(in_box(box) & F.col("ts").isNotNull())


def build_start_end_pairs(fixes: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Pair every fix at a trajectory's earliest timestamp with every fix at its latest.

    Timestamp ties produce a Cartesian product, so pairs are counted by quadrant. The result is
    ``id, first_ts, last_ts, start_quadrant, end_quadrant, n_pairs``, at most 16 rows per id.
    """
    fix_quadrant = quadrant(point(), get_quadrant_split(box))
    quadrant_counts = F.array(
        *(F.count_if(fix_quadrant == index) for index in range(4))
    )
    return (
        clip_fixes_to_box(fixes, box)
        .groupBy("id", "ts")
        .agg(quadrant_counts.alias("counts"))
        .groupBy("id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("counts", "ts").alias("starts"),
            F.max_by("counts", "ts").alias("ends"),
        )
        .select("*", F.posexplode("starts").alias("start_quadrant", "n_starts"))
        .select("*", F.posexplode("ends").alias("end_quadrant", "n_ends"))
        .withColumn("n_pairs", F.col("n_starts") * F.col("n_ends"))
        .filter(F.col("n_pairs") > 0)
        .select(
            "id", "first_ts", "last_ts", "start_quadrant", "end_quadrant", "n_pairs"
        )
    )


def compute_quadrant_retention(pairs: DataFrame) -> DataFrame:
    """Count pairs from :func:`build_start_end_pairs` by whether start and end quadrants match."""
    is_same_quadrant = (F.col("start_quadrant") == F.col("end_quadrant")).alias(
        "same_quadrant"
    )
    return pairs.groupBy(is_same_quadrant).agg(F.sum("n_pairs").alias("n"))


def write_quadrant_pairs(
    fixes: DataFrame, output: str, box: Box = CITY_BOX
) -> DataFrame:
    """Write the result of :func:`build_start_end_pairs` to Parquet and read it back."""
    build_start_end_pairs(fixes, box).write.parquet(output)
    return fixes.sparkSession.read.parquet(output)


def quadrant_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count trajectories that start and end in the same quadrant; write the pairs to ``output``."""
    fixes = parse_fixes(read_table(spark, data_dir, "fix_lines"))
    return compute_quadrant_retention(
        write_quadrant_pairs(fixes, output or scratch_path(spark, "quadrant_pairs"))
    )


def _build_pairs_sql(fixes_relation: str) -> str:
    return f"""
    WITH f AS (
        SELECT id, ts, {QUADRANT} AS quadrant, min(ts) OVER w AS first_ts, max(ts) OVER w AS last_ts
        FROM {fixes_relation} WHERE {IN_CITY} WINDOW w AS (PARTITION BY id))
    SELECT id, a.first_ts, a.last_ts, a.quadrant AS start_quadrant, b.quadrant AS end_quadrant,
           count(*) AS n_pairs
    FROM f a JOIN f b USING (id) WHERE a.ts = a.first_ts AND b.ts = b.last_ts GROUP BY ALL"""


QUADRANT_RETENTION_SQL = f"""
SELECT start_quadrant = end_quadrant AS same_quadrant, sum(n_pairs)::BIGINT AS n
FROM ({_build_pairs_sql(f"({USABLE_FIX_LINES_SQL})")}) GROUP BY ALL
"""


def quadrant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored trajectory's time span in the city and its start and end quadrants."""
    return build_start_end_pairs(read_table(spark, data_dir, "fixes"))


QUADRANT_PAIRS_SQL = _build_pairs_sql("fixes")


def get_trajectory_endpoints(fixes: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Return one row per trajectory with its first and last fix and their quadrants.

    Timestamp ties are broken by position. ``fixes`` may be a streaming DataFrame.
    """
    split = get_quadrant_split(box)
    start_quadrant = quadrant(point("first."), split)
    end_quadrant = quadrant(point("last."), split)
    return ends(clip_fixes_to_box(fixes, box), keys=["id"]).select(
        "id",
        *(F.col("first")[name].alias(f"start_{name}") for name in FIX_ORDER),
        *(F.col("last")[name].alias(f"end_{name}") for name in FIX_ORDER),
        start_quadrant.alias("start_quadrant"),
        end_quadrant.alias("end_quadrant"),
        (start_quadrant == end_quadrant).alias("same_quadrant"),
    )


def trajectory_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when, where and in which quadrant each trajectory starts and ends in the city."""
    return get_trajectory_endpoints(read_table(spark, data_dir, "fixes"))


TRAJECTORY_ENDPOINTS_SQL = f"""
WITH f AS (SELECT id, ts, x, y, {QUADRANT} AS q FROM fixes WHERE {IN_CITY} AND ts IS NOT NULL)
SELECT id, a.ts AS start_ts, a.x AS start_x, a.y AS start_y, b.ts AS end_ts, b.x AS end_x,
       b.y AS end_y, a.q AS start_quadrant, b.q AS end_quadrant, a.q = b.q AS same_quadrant
FROM (SELECT DISTINCT ON (id) * FROM f ORDER BY ts, x, y) a
JOIN (SELECT DISTINCT ON (id) * FROM f ORDER BY ts DESC, x DESC, y DESC) b USING (id)
"""
