"""Planar geometry on plain numeric columns, which keeps Parquet statistics usable.

Distances are always compared as ``dx*dx + dy*dy <= r*r``. Rectangle distance bounds use the same
operations in the same order, so floating-point rounding never makes them disagree with that test.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgrid.model import Box, Circle, pad_radius

RECT_COLUMNS = ("min_x", "max_x", "min_y", "max_y")


class Point(NamedTuple):
    """A point defined by two column expressions."""

    x: Column
    y: Column


class Rect(NamedTuple):
    """An axis-aligned rectangle defined by four column expressions."""

    min_x: Column
    max_x: Column
    min_y: Column
    max_y: Column

    def grown(self, radius: Column | float) -> Rect:
        """Return this rectangle expanded to contain every point within ``radius`` of it."""
        margin = pad_radius(radius)
        return Rect(
            self.min_x - margin,
            self.max_x + margin,
            self.min_y - margin,
            self.max_y + margin,
        )

    def holds(self, other: Rect) -> Column:
        return (
            (self.min_x <= other.min_x)
            & (other.max_x <= self.max_x)
            & (self.min_y <= other.min_y)
            & (other.max_y <= self.max_y)
        )

    def meets(self, other: Rect) -> Column:
        return (
            (self.min_x <= other.max_x)
            & (other.min_x <= self.max_x)
            & (self.min_y <= other.max_y)
            & (other.min_y <= self.max_y)
        )


def point(prefix: str = "") -> Point:
    """Build a point from the columns ``<prefix>x`` and ``<prefix>y``."""
    return Point(F.col(f"{prefix}x"), F.col(f"{prefix}y"))


def rect_from_columns(prefix: str = "") -> Rect:
    """Build a rectangle from the columns ``<prefix>min_x`` to ``<prefix>max_y``."""
    return Rect(*(F.col(prefix + name) for name in RECT_COLUMNS))


def rect_from_point(p: Point) -> Rect:
    """Build a degenerate rectangle that covers a single point."""
    return Rect(p.x, p.x, p.y, p.y)


def rect_from_corners(a: Point, b: Point) -> Rect:
    """Build a rectangle from two opposite corners."""
    return Rect(
        F.least(a.x, b.x), F.greatest(a.x, b.x), F.least(a.y, b.y), F.greatest(a.y, b.y)
    )


def rect_from_box(box: Box) -> Rect:
    """Convert a constant box to a rectangle of literals."""
    return Rect(*(F.lit(float(getattr(box, name))) for name in RECT_COLUMNS))


def bounding_rect(rect: Rect | None = None) -> list[Column]:
    """Return aggregates for the bounding box of ``rect``, or of the rows' positions by default."""
    rect = rect_from_point(point()) if rect is None else rect
    return [
        F.min(rect.min_x).alias("min_x"),
        F.max(rect.max_x).alias("max_x"),
        F.min(rect.min_y).alias("min_y"),
        F.max(rect.max_y).alias("max_y"),
    ]


def is_finite(value: Column) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and infinities, and null for null."""
    return (value > -math.inf) & (value < math.inf)


def has_valid_position() -> Column:
    """Check whether ``x`` and ``y`` are both finite."""
    return is_finite(F.col("x")) & is_finite(F.col("y"))


def in_box(box: Box) -> Column:
    """Check whether the row's position lies in ``box``."""
    return rect_from_box(box).holds(rect_from_point(point()))


def in_circle(circle: Circle) -> Column:
    """Check whether the row's position lies in ``circle``.

    The extra bounding-box predicate can be pushed down to the file scan.
    """
    centre = Point(F.lit(circle.x), F.lit(circle.y))
    return in_box(circle.bounds) & within_distance(point(), centre, circle.radius)


def quadrant(p: Point, split: tuple[float, float]) -> Column:
    """Return the quadrant: 0 for low x and low y, 1 for high y only, 2 for high x only, else 3.

    A point on a split line counts as low.
    """
    return (p.x > split[0]).cast("int") * 2 + (p.y > split[1]).cast("int")


def cell(size: float, p: Point | None = None, prefix: str = "cell_") -> list[Column]:
    """Return the indices of a point's square grid cell as ``<prefix>x`` and ``<prefix>y``."""
    p = point() if p is None else p
    return [
        F.floor(p.x / size).alias(f"{prefix}x"),
        F.floor(p.y / size).alias(f"{prefix}y"),
    ]


def encode_cell_key(index: Point) -> Column:
    """Pack cell indices into one bigint that sorts by x, then y. Indices must fit in 31 bits."""
    return F.shiftleft(index.x.cast("long"), 32) + index.y + 2**31


def cell_id(size: Column | float, p: Point | None = None) -> Column:
    """Return the key of the cell that contains a point; see :func:`encode_cell_key`."""
    return encode_cell_key(Point(*cell(size, p)))


def decode_cell_key(key: Column, prefix: str = "cell_") -> list[Column]:
    """Unpack a key from :func:`encode_cell_key` into its x and y cell indices."""
    return [
        F.shiftright(key, 32).alias(f"{prefix}x"),
        (key.bitwiseAND(2**32 - 1) - 2**31).alias(f"{prefix}y"),
    ]


def squared_distance(a: Point, b: Point) -> Column:
    return _squared_length(a.x - b.x, a.y - b.y)


def distance(a: Point, b: Point) -> Column:
    return F.sqrt(squared_distance(a, b))


def within_distance(a: Point, b: Point, radius: Column | float) -> Column:
    """Check whether two points are at most ``radius`` apart."""
    return squared_distance(a, b) <= radius * radius


def min_squared_distance(a: Rect, b: Rect) -> Column:
    """Return the minimum squared distance between any point in ``a`` and any point in ``b``."""
    return _squared_length(
        F.greatest(a.min_x - b.max_x, b.min_x - a.max_x, F.lit(0.0)),
        F.greatest(a.min_y - b.max_y, b.min_y - a.max_y, F.lit(0.0)),
    )


def max_squared_distance(a: Rect, b: Rect) -> Column:
    """Return the maximum squared distance between any point in ``a`` and any point in ``b``."""
    return _squared_length(
        F.greatest(a.max_x - b.min_x, b.max_x - a.min_x),
        F.greatest(a.max_y - b.min_y, b.max_y - a.min_y),
    )


def side_of_line(p: Point, start: Point, end: Point) -> Column:
    """Return the cross product: positive if ``p`` is left of the directed line, zero if on it."""
    return (end.x - start.x) * (p.y - start.y) - (end.y - start.y) * (p.x - start.x)


def is_near_segment(p: Point, start: Point, end: Point, radius: float) -> Column:
    """Check whether ``p`` is within ``radius`` of the segment from ``start`` to ``end``."""
    sq_length = squared_distance(end, start)
    dot = (p.x - start.x) * (end.x - start.x) + (p.y - start.y) * (end.y - start.y)
    cross = side_of_line(p, start, end)
    is_near_interior = (
        (dot > 0) & (dot < sq_length) & (cross * cross <= sq_length * (radius * radius))
    )
    return (
        is_near_interior
        | within_distance(p, start, radius)
        | within_distance(p, end, radius)
    )


def _squared_length(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy
