"""Clip trajectories to areas and compute entry and exit points, times and distance travelled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX, CITY_CENTRE
from trailgrid.functions.clock import seconds_between
from trailgrid.functions.geometry import (
    Point,
    point,
    rect_from_point,
    rect_from_box,
    squared_distance,
    within_distance,
)
from trailgrid.model import FIX_ORDER, TRAJECTORY_KEYS, Box, Circle
from trailgrid.operators.cleaning import filter_timestamped_fixes
from trailgrid.operators.sequence import (
    SEQUENCE_SQL,
    in_sequence,
    is_gap,
    compute_steps,
)
from trailgrid.operators.skew import join_summary
from trailgrid.sources.scratch import materialize
from trailgrid.sources.tables import read_table


def find_passages(
    fixes: DataFrame, areas: Mapping[str, Box | Circle], min_length: float = 1.0
) -> DataFrame:
    """Return one row per trajectory passage of at least ``min_length`` through a named area.

    Positions are linearly interpolated between fixes, except across gaps, so a passage may contain
    no fix. ``passage_no`` starts at 1 and follows travel order. Entry and exit points are
    interpolated on the area boundary, with times in seconds since the trajectory's first fix.
    """
    if not areas:
        raise ValueError("at least one area is needed")

    def interpolate(fraction: Column) -> Column:
        x, y = (a + fraction * (b - a) for a, b in zip(point(), point("following.")))
        return F.struct(
            x.alias("x"),
            y.alias("y"),
            "ts",
            (fraction * F.col("seconds")).alias("later"),
        )

    intersections = F.array(
        *(_intersect_step_with_area(name, area) for name, area in areas.items())
    )
    t_enter, t_exit = F.col("enters"), F.col("leaves")
    clipped_steps = materialize(
        compute_steps(fixes)
        .filter(
            ~is_gap(squared_distance(point("following."), point()), F.col("seconds"))
        )
        # Spark eliminates common subexpressions in a projection, but not inside a generator.
        .withColumn("crossings", intersections)
        .select("*", F.inline_outer("crossings"))
        .withColumns(_build_clip_columns())
        .filter(t_enter <= t_exit)
        .withColumns({"enter": interpolate(t_enter), "leave": interpolate(t_exit)})
        .withColumn("metres", (t_exit - t_enter) * F.col("metres"))
        .select(
            "area", *TRAJECTORY_KEYS, *FIX_ORDER, "stretch", "enter", "leave", "metres"
        )
    )
    sort_key = F.struct(*FIX_ORDER)
    passages = materialize(
        in_sequence(clipped_steps, fixes, ["area"], running=["stretch"])
        .groupBy("area", *TRAJECTORY_KEYS, "stretch")
        .agg(
            F.min("ts").alias("ts"),
            F.min_by("enter", sort_key).alias("enter"),
            F.max_by("leave", sort_key).alias("leave"),
            F.sum("metres").alias("length_m"),
        )
        .filter(F.col("length_m") >= min_length)
    )
    start_times = (
        filter_timestamped_fixes(fixes)
        .groupBy(*TRAJECTORY_KEYS)
        .agg(F.min("ts").alias("start"))
    )
    numbered_passages = in_sequence(passages, fixes, ["area"], ["ts", "stretch"])
    endpoint_cols = ("enter", "leave")
    return join_summary(numbered_passages, start_times, TRAJECTORY_KEYS).select(
        "area",
        *TRAJECTORY_KEYS,
        F.col("seq").cast("int").alias("passage_no"),
        *(F.col(c)[axis].alias(f"{c}_{axis}") for c in endpoint_cols for axis in "xy"),
        *(
            (seconds_between("start", f"{c}.ts") + F.col(c)["later"]).alias(f"{c}_s")
            for c in endpoint_cols
        ),
        "length_m",
    )


def _intersect_step_with_area(name: str, area: Box | Circle) -> Column:
    """Return whether a step's endpoints are in the area, and where its line enters and exits."""
    start, end = point(), point("following.")
    if isinstance(area, Box):
        starts_inside, ends_inside = (
            rect_from_box(area).holds(rect_from_point(p)) for p in (start, end)
        )
        t_enter, t_exit = _intersect_line_with_box(start, end, area)
    else:
        centre = Point(F.lit(area.x), F.lit(area.y))
        starts_inside, ends_inside = (
            within_distance(p, centre, area.radius) for p in (start, end)
        )
        t_enter, t_exit = _intersect_line_with_circle(start, end, area)
    return F.struct(
        F.lit(name).alias("area"),
        starts_inside.alias("starts_inside"),
        ends_inside.alias("ends_inside"),
        t_enter.alias("line_enters"),
        t_exit.alias("line_leaves"),
    )


def _build_clip_columns() -> dict[str, Column]:
    """Build a step's entry and exit fractions in [0, 1]; ``stretch`` is 1 if a passage starts."""
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    t_enter = F.col("line_enters")
    t_exit = F.col("line_leaves")

    def clamp(fraction: Column) -> Column:
        return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))

    previous_step = squared_distance(point(), point("previous.")), seconds_between(
        "previous.ts", "ts"
    )
    continues_passage = starts_inside & is_gap(*previous_step).eqNullSafe(False)
    intersects = (
        starts_inside
        | ends_inside
        | ((t_enter <= t_exit) & (t_enter <= 1) & (t_exit >= 0))
    )
    return {
        "enters": F.when(starts_inside, 0.0).when(
            intersects, clamp(F.nvl(t_enter, F.lit(1.0)))
        ),
        "leaves": F.when(ends_inside, 1.0).otherwise(clamp(t_exit)),
        "stretch": (~continues_passage).cast("long"),
    }


def _intersect_line_with_box(
    start: Point, end: Point, box: Box
) -> tuple[Column, Column]:
    """Return the entry and exit parameters of a step's line; exit precedes entry if it misses."""
    entries, exits = [], []
    for a, b, low, high in zip(
        start, end, (box.min_x, box.min_y), (box.max_x, box.max_y)
    ):
        intersections = [F.try_divide(bound - a, b - a) for bound in (low, high)]
        entries.append(F.coalesce(F.least(*intersections), F.lit(0.0)))
        exits.append(
            F.coalesce(
                F.greatest(*intersections), F.when(a.between(low, high), 1), F.lit(-1)
            )
        )
    return F.greatest(*entries), F.least(*exits)


def _intersect_line_with_circle(
    start: Point, end: Point, circle: Circle
) -> tuple[Column, Column]:
    """Return the entry and exit parameters of a step's line, or nulls if it misses the circle."""
    dx = circle.x - start.x
    dy = circle.y - start.y
    length_sq = squared_distance(end, start)
    t_closest = F.try_divide(dx * (end.x - start.x) + dy * (end.y - start.y), length_sq)
    half_chord = t_closest * t_closest - F.try_divide(
        dx * dx + dy * dy - circle.radius**2, length_sq
    )
    half_chord = F.when(half_chord >= 0, F.sqrt(half_chord))
    return t_closest - half_chord, t_closest + half_chord


def clip_trajectories(
    spark: SparkSession,
    data_dir: str,
    box: Box | None = CITY_BOX,
    circle: Circle | None = CITY_CENTRE,
) -> DataFrame:
    """Clip trajectories to a box and a circle; return each passage's endpoints, times and length."""
    areas = {name: area for name, area in (("box", box), ("circle", circle)) if area}
    return find_passages(read_table(spark, data_dir, "fixes"), areas)


# Split each step where it crosses a boundary line, then classify each segment by its midpoint.
PASSAGES_SQL = f"""
WITH s AS (
    SELECT *, next_x - x AS sx, next_y - y AS sy, x + 322357 AS cx, y - 4463408 AS cy,
           -(cx * sx + cy * sy) / (sx * sx + sy * sy) AS closest,
           closest * closest - (cx * cx + cy * cy - 4e6) / (sx * sx + sy * sy) AS reach,
           sqrt(if(reach > 0 AND isfinite(reach), reach, NULL)) AS half,
           list_sort(list_distinct([0, 1] || list_filter(
               [(-339220 - x) / sx, (-309375 - x) / sx, (4444725 - y) / sy, (4478070 - y) / sy,
                closest - half, closest + half], lambda t: t > 1e-9 AND t < 1 - 1e-9))) AS cuts,
           date_diff('second', min(ts) OVER (PARTITION BY id, oid), ts) AS since
    FROM ({SEQUENCE_SQL})),
parts AS (
    SELECT *, unnest(cuts[:-2]) AS t0, unnest(cuts[2:]) AS t1 FROM s WHERE next_ts IS NOT NULL),
judged AS (
    SELECT *, x + sx * (t0 + t1) / 2 AS mx, y + sy * (t0 + t1) / 2 AS my,
           metres <= 2000 AND seconds <= 300 AND if(area = 'box',
               mx BETWEEN -339220 AND -309375 AND my BETWEEN 4444725 AND 4478070,
               (mx + 322357) ** 2 + (my - 4463408) ** 2 <= 4e6) AS inside
    FROM parts, unnest(['box', 'circle']) areas(area)),
stretches AS (
    SELECT area, id, oid, min(seq + t0) AS place,
           arg_min(x + sx * t0, seq + t0) AS enter_x, arg_min(y + sy * t0, seq + t0) AS enter_y,
           arg_max(x + sx * t1, seq + t0) AS leave_x, arg_max(y + sy * t1, seq + t0) AS leave_y,
           min(since + seconds * t0) AS enter_s, max(since + seconds * t1) AS leave_s,
           sum(metres * (t1 - t0)) AS length_m
    FROM (SELECT *, count_if(NOT inside) OVER (PARTITION BY area, id, oid ORDER BY seq, t0) AS run
          FROM judged)
    WHERE inside GROUP BY area, id, oid, run HAVING length_m >= 1)
SELECT area, id, oid, (row_number() OVER (PARTITION BY area, id, oid ORDER BY place))::INT
       AS passage_no, * EXCLUDE (area, id, oid, place)
FROM stretches
"""
