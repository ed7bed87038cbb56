"""Geometry types, time periods and table schemas.

Coordinates are in projected metres, and timestamps have no time zone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

FIX_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("oid", LongType())
    .add("x", DoubleType())
    .add("y", DoubleType())
    .add("ts", TimestampNTZType())
)
POI_SCHEMA = (
    StructType()
    .add("poi_id", LongType())
    .add("tags", StringType())
    .add("x", DoubleType())
    .add("y", DoubleType())
)

FIX_COLUMNS = tuple(FIX_SCHEMA.names)
POI_COLUMNS = tuple(POI_SCHEMA.names)

# A trajectory is one recording (id) of one moving object (oid); ids are not unique across objects.
TRAJECTORY_KEYS = ("id", "oid")
# GPS loggers can report two positions in the same second, so coordinates break timestamp ties.
FIX_ORDER = ("ts", "x", "y")


@dataclass(frozen=True)
class Box:
    """An axis-aligned bounding box, inclusive of its boundary."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float

    def __post_init__(self) -> None:
        if not (self.min_x <= self.max_x and self.min_y <= self.max_y):
            raise ValueError(
                f"the low corner must not lie beyond the high corner: {self}"
            )

    @property
    def width(self) -> float:
        return self.max_x - self.min_x

    @property
    def height(self) -> float:
        return self.max_y - self.min_y

    @property
    def centre(self) -> tuple[float, float]:
        return (self.min_x + self.max_x) / 2, (self.min_y + self.max_y) / 2


@dataclass(frozen=True)
class Circle:
    """A circular region, inclusive of its boundary."""

    x: float
    y: float
    radius: float

    def __post_init__(self) -> None:
        require_positive("radius", self.radius)

    @property
    def bounds(self) -> Box:
        padded_radius = pad_radius(self.radius)
        return Box(
            self.x - padded_radius,
            self.y - padded_radius,
            self.x + padded_radius,
            self.y + padded_radius,
        )


@dataclass(frozen=True)
class Season:
    """An inclusive range of calendar months, applied to each of the given years."""

    years: tuple[int, ...]
    first_month: int = 1
    last_month: int = 12

    def __post_init__(self) -> None:
        if not self.years or not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(
                f"a season needs a year, and months in calendar order: {self}"
            )


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` if ``value`` is zero, negative, infinite or NaN."""
    if not 0 < value < math.inf:
        raise ValueError(f"{name} must be positive and finite, not {value}")


def pad_radius(radius):
    """Pad a radius (a number or a column) by one micrometre for use in a coarse pre-filter.

    Floating-point error can let a point pass the squared-distance test while falling just outside
    ``centre +- radius``. The padding exceeds that error for all coordinates below 1e8.
    """
    return radius + 1e-6
