"""Column expressions on arrays that Spark does not have built in."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate (e.g. sum or max) of non-negative integers in O(n log n)."""

    def scan_step(totals: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - offset), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array.cast("array<int>"), scan_step)

    return bind(values, scan)


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant, non-empty array from one literal in the plan instead of one per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
