"""Hilbert curve indexing: a sort order that preserves spatial locality."""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEP_BITS = 4
_STEP_SIDE = 1 << _STEP_BITS
# Orientation flags: the base U shape may be transposed, rotated by 180 degrees, or both.
_TRANSPOSED, _TURNED = 1, 2
_ORIENTATIONS = 4


def with_hilbert_index(
    points: DataFrame, output_col: str, resolution: float, bits: int
) -> DataFrame:
    """Add the Hilbert index of ``x, y`` on a square grid with ``2**bits`` cells per side.

    The grid is centred on the origin and wraps around at its edges; each cell is ``resolution``
    metres wide. ``bits`` must be a multiple of four, up to 28. Each projection refines the index by
    four bits per axis and stores the curve orientation in the index's lowest two bits.
    """
    lookup_table = F.from_json(F.lit(json.dumps(_build_step_table())), "array<int>")
    grid_x, grid_y = (
        f"(floor({axis} / {resolution}D) + {1 << (bits - 1)})" for axis in "xy"
    )
    points = points.withColumn(output_col, F.lit(0).cast("long"))
    for shift in range(bits - _STEP_BITS, -1, -_STEP_BITS):
        digit_x, digit_y = (
            f"(shiftright({coord}, {shift}) & {_STEP_SIDE - 1})"
            for coord in (grid_x, grid_y)
        )
        orientation = f"({output_col} % {_ORIENTATIONS})"
        lookup_index = F.expr(
            f"int(({orientation} * {_STEP_SIDE} + {digit_x}) * {_STEP_SIDE} + {digit_y})"
        )
        index_prefix = F.expr(f"({output_col} - {orientation}) * {_STEP_SIDE**2}")
        points = points.withColumn(
            output_col, index_prefix + F.get(lookup_table, lookup_index)
        )
    return points


@cache
def _build_step_table() -> tuple[int, ...]:
    """Build the lookup table from (orientation, x, y) to packed curve index and next orientation."""
    return tuple(
        _compute_step_entry(orientation, x, y)
        for orientation in range(_ORIENTATIONS)
        for x in range(_STEP_SIDE)
        for y in range(_STEP_SIDE)
    )


def _compute_step_entry(orientation: int, x: int, y: int) -> int:
    curve_index = 0
    for bit in reversed(range(_STEP_BITS)):
        quadrant = (x >> bit & 1, y >> bit & 1)
        if orientation & _TURNED:
            quadrant = (1 - quadrant[0], 1 - quadrant[1])
        if orientation & _TRANSPOSED:
            quadrant = quadrant[::-1]
        quadrant_index = ((0, 0), (0, 1), (1, 1), (1, 0)).index(quadrant)
        orientation ^= (_TRANSPOSED, 0, 0, _TRANSPOSED | _TURNED)[quadrant_index]
        curve_index = curve_index * 4 + quadrant_index
    return curve_index * _ORIENTATIONS + orientation
