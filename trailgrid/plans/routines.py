"""Daily routines: home and work location inference and frequent travel sequence mining."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailgrid.functions.clock import calendar_date, epoch_seconds
from trailgrid.functions.geometry import cell, distance, point, within_distance
from trailgrid.operators.cleaning import TRACK_POINTS_SQL, filter_timestamped_fixes
from trailgrid.operators.sequence import ends, compute_steps
from trailgrid.operators.skew import join_summary
from trailgrid.plans.sql_terms import cell_columns_sql
from trailgrid.sources.scratch import IterationCheckpoint, materialize
from trailgrid.sources.tables import read_table

_HOUR, _DAY = 3600, 24 * 3600
NIGHT_HOURS = ((0, 6), (22, 24))
WORK_HOURS = ((9, 17),)


def infer_home_and_work_cells(
    fixes: DataFrame,
    cell_size: float = 500.0,
    max_distance: float = 200.0,
    max_gap: int = _DAY,
) -> DataFrame:
    """Infer each object's home and work cells from its dwell time.

    Home is the cell with the most dwell time at night. Work is the cell, excluding home, with the
    most dwell time during working hours. Dwell time is the time between two consecutive fixes,
    across all of the object's trajectories, that are within ``max_distance`` metres and ``max_gap``
    seconds. Ties are broken by the smallest x index, then y index. If there is no qualifying dwell
    time, the cell and the commute distance between the cell centres are null.
    """
    start = epoch_seconds()
    end = epoch_seconds("following.ts")

    def sum_dwell(hours: tuple, days_per_week: int) -> Column:
        return F.sum(
            _cumulative_seconds_in_hours(hours, days_per_week, end)
            - _cumulative_seconds_in_hours(hours, days_per_week, start)
        )

    def top_cell(name: str, is_eligible: Column) -> Column:
        sort_key = F.struct(
            (-F.col(f"{name}_seconds")).alias("rank"), "cell_x", "cell_y"
        )
        return F.min(
            F.when(is_eligible & (F.col(f"{name}_seconds") > 0), sort_key)
        ).alias(name)

    dwell_times = materialize(
        compute_steps(fixes.withColumn("id", F.col("oid")))
        .filter(
            within_distance(point("following."), point(), max_distance)
            & (F.col("seconds") <= max_gap)
        )
        .groupBy("oid", *cell(cell_size))
        .agg(
            sum_dwell(NIGHT_HOURS, 7).alias("home_seconds"),
            sum_dwell(WORK_HOURS, 5).alias("work_seconds"),
        )
    )
    is_home = within_distance(point("cell_"), point("home.cell_"), 0).eqNullSafe(True)
    home_work_cells = (
        join_summary(
            dwell_times,
            dwell_times.groupBy("oid").agg(top_cell("home", F.lit(True))),
            ["oid"],
        )
        .groupBy("oid", "home")
        .agg(top_cell("work", ~is_home))
    )

    def output_columns(name: str) -> list[Column]:
        seconds = F.coalesce(-F.col(f"{name}.rank"), F.lit(0)).alias(f"{name}_seconds")
        return [
            *(
                F.col(f"{name}.cell_{axis}").alias(f"{name}_cell_{axis}")
                for axis in "xy"
            ),
            seconds,
        ]

    commute_distance = distance(point("home.cell_"), point("work.cell_")) * cell_size
    return (
        filter_timestamped_fixes(fixes)
        .select("oid")
        .distinct()
        .join(home_work_cells, "oid", "left")
        .select(
            "oid",
            *output_columns("home"),
            *output_columns("work"),
            commute_distance.alias("commute_m"),
        )
    )


def _cumulative_seconds_in_hours(
    hours: tuple, days_per_week: int, unix_time: Column
) -> Column:
    """Return the cumulative seconds up to ``unix_time`` that fall within the ``hours`` ranges.

    Only the first ``days_per_week`` days of each week count, starting on Monday.
    """
    # The Unix epoch began on a Thursday, so offset by 3 days to start weeks on Monday.
    day = F.floor(unix_time / _DAY) + 3
    second_of_day = F.pmod(unix_time, F.lit(_DAY))
    weekday = F.pmod(day, F.lit(7))
    full_days = F.floor(day / 7) * days_per_week + F.least(
        weekday, F.lit(days_per_week)
    )
    partial_day_seconds = sum(
        F.greatest(F.least(second_of_day, F.lit(end * _HOUR)) - start * _HOUR, F.lit(0))
        for start, end in hours
    )
    seconds_per_day = sum(end - start for start, end in hours) * _HOUR
    return full_days * seconds_per_day + F.when(
        weekday < days_per_week, partial_day_seconds
    ).otherwise(0)


def home_and_work_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each object's home location, work location and commute distance."""
    return infer_home_and_work_cells(read_table(spark, data_dir, "fixes"))


HOME_AND_WORK_PLACES_SQL = f"""
WITH rests AS (
    SELECT oid, {cell_columns_sql(500)}, ts, lead(ts) OVER w AS next_ts
    FROM ({TRACK_POINTS_SQL}) WINDOW w AS (PARTITION BY oid ORDER BY ts, x, y)
    QUALIFY (lead(x) OVER w - x) ** 2 + (lead(y) OVER w - y) ** 2 <= 200 * 200
        AND next_ts <= ts + INTERVAL 24 HOUR),
hours AS (
    SELECT *, date_diff('second', greatest(ts, h), least(next_ts, h + INTERVAL 1 HOUR)) AS seconds
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', ts), next_ts, INTERVAL 1 HOUR)) AS h
          FROM rests)),
totals AS (
    SELECT oid, cell_x, cell_y, sum(seconds) FILTER (hour(h) < 6 OR hour(h) >= 22) AS night,
           sum(seconds) FILTER (hour(h) BETWEEN 9 AND 16 AND isodow(h) <= 5) AS daytime
    FROM hours GROUP BY ALL),
homes AS (SELECT DISTINCT ON (oid) * FROM totals WHERE night > 0 ORDER BY -night, cell_x, cell_y),
jobs AS (
    SELECT DISTINCT ON (oid) * FROM totals ANTI JOIN homes USING (oid, cell_x, cell_y)
    WHERE daytime > 0 ORDER BY -daytime, cell_x, cell_y)
SELECT oid, h.cell_x AS home_cell_x, h.cell_y AS home_cell_y,
       coalesce(h.night, 0)::BIGINT AS home_seconds, j.cell_x AS work_cell_x,
       j.cell_y AS work_cell_y, coalesce(j.daytime, 0)::BIGINT AS work_seconds,
       500 * sqrt((h.cell_x - j.cell_x) ** 2 + (h.cell_y - j.cell_y) ** 2) AS commute_m
FROM (SELECT DISTINCT oid FROM ({TRACK_POINTS_SQL}))
LEFT JOIN homes h USING (oid) LEFT JOIN jobs j USING (oid)
"""


def build_itineraries(fixes: DataFrame, cell_size: float) -> DataFrame:
    """Return each object's daily itinerary as ``oid, day, cell, stops``.

    An itinerary lists the origin and destination cells of the trajectories that start on that day,
    and ``stops`` holds a cell's positions in that list. Consecutive duplicate cells are collapsed
    into one stop.
    """
    endpoint_cells = (
        F.concat_ws(",", *cell(cell_size, point(prefix)))
        for prefix in ("first.", "last.")
    )
    day_window = Window.partitionBy("oid", "day").orderBy("first.ts", "id", "end")
    return (
        ends(filter_timestamped_fixes(fixes))
        .select("*", F.posexplode(F.array(*endpoint_cells)).alias("end", "cell"))
        .withColumn("day", calendar_date("first.ts"))
        .withColumns(
            {
                "stop": F.row_number().over(day_window),
                "before": F.lag("cell").over(day_window),
            }
        )
        .filter(~F.col("cell").eqNullSafe(F.col("before")))
        .groupBy("oid", "day", "cell")
        .agg(F.sort_array(F.collect_list("stop")).alias("stops"))
    )


def mine_frequent_sequences(
    fixes: DataFrame, cell_size: float = 1000.0, min_objects: int = 3
) -> DataFrame:
    """Find the cell sequences in the daily itineraries of at least ``min_objects`` objects.

    Sequences have two or more cells, have no maximum length and need not be contiguous. As in
    PrefixSpan, each iteration extends the frequent sequences by one cell from the end of their
    earliest match in an itinerary. The object with the longest itinerary, such as a fleet, could
    generate a candidate for nearly every cell, so it is treated as a skewed key and only checked
    against the candidates generated by the other objects.
    """
    if min_objects < 2:
        raise ValueError("a sequence must be shared by at least two objects")
    visits = materialize(build_itineraries(fixes, cell_size))
    skewed_oid = visits.agg(F.max_by("oid", F.array_max("stops"))).first()[0]
    is_skewed = F.col("oid").eqNullSafe(skewed_oid)
    itinerary_keys = ["oid", "day"]

    def extend_prefixes(df: DataFrame) -> DataFrame:
        next_stop = F.array_min(F.filter("stops", lambda stop: stop > F.col("reached")))
        df = df.filter(F.array_max("stops") > F.col("reached"))
        return df.select(*itinerary_keys, "cells", "cell", next_stop.alias("reached"))

    def find_frequent(df: DataFrame, keys: list[str], min_support: int) -> DataFrame:
        counts = F.count("*").alias("n_itineraries"), F.count_distinct("oid").alias(
            "n_objects"
        )
        return materialize(
            df.groupBy(*keys).agg(*counts).filter(F.col("n_objects") >= min_support)
        )

    first_stop = F.col("stops")[0].alias("reached")
    matches = IterationCheckpoint(
        visits.select(*itinerary_keys, F.col("cell").alias("cells"), first_stop)
    )
    levels = []
    while True:
        levels.append(find_frequent(matches.rows, ["cells"], min_objects))
        if levels[-1].isEmpty():
            sequences = reduce(DataFrame.union, levels[1:-1], levels[-1])
            n_cells = F.size(F.split("cells", ">")).alias("n_cells")
            return sequences.select("cells", n_cells, "n_itineraries", "n_objects")
        prefixes = matches.rows.join(levels[-1], "cells", "semi")
        extensions = materialize(
            extend_prefixes(prefixes.filter(~is_skewed).join(visits, itinerary_keys))
        )
        candidates = find_frequent(extensions, ["cells", "cell"], min_objects - 1)
        skewed_visits = (
            prefixes.filter(is_skewed)
            .join(candidates, "cells")
            .join(visits, [*itinerary_keys, "cell"])
        )
        extended_cells = F.concat_ws(">", "cells", "cell").alias("cells")
        matches.replace(
            extensions.union(extend_prefixes(skewed_visits)).select(
                *itinerary_keys, extended_cells, "reached"
            )
        )


def frequent_travel_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sequences of 1 km cells that three or more objects visit in order within a day."""
    return mine_frequent_sequences(read_table(spark, data_dir, "fixes"))
