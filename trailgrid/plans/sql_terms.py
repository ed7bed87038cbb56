"""SQL fragments shared across jobs, with the city defaults inlined as literals."""

IN_CITY = "(x BETWEEN -339220 AND -309375 AND y BETWEEN 4444725 AND 4478070)"
IN_CENTRE = (
    "((x + 322357) * (x + 322357) + (y - 4463408) * (y - 4463408) <= 2000 * 2000)"
)
QUADRANT = "(2 * (x > -324297.5)::INTEGER + (y > 4461397)::INTEGER)"
ON_WORKDAY = "(isodow(ts) <= 5)"
ON_REPORT_DAY = f"({ON_WORKDAY} AND year(ts) IN (2008, 2009))"
IN_SEASON = "(year(ts) BETWEEN 2007 AND 2011 AND month(ts) BETWEEN 2 AND 6)"


def squared(a: str, b: str) -> str:
    """Return SQL for the squared distance between the rows aliased ``a`` and ``b``."""
    return f"(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"


def within_radius_sql(a: str, b: str, radius: int = 100) -> str:
    """Return a join condition for rows at most ``radius`` apart.

    The range predicate on x only speeds up the join and does not affect the result.
    """
    x_range = f"{b}.x BETWEEN {a}.x - {radius + 1} AND {a}.x + {radius + 1}"
    return f"({x_range} AND {squared(a, b)} <= {radius * radius})"


def cell_columns_sql(cell_size: int) -> str:
    """Return SQL for the ``cell_x`` and ``cell_y`` columns of a square grid."""
    return f"floor(x / {cell_size})::BIGINT AS cell_x, floor(y / {cell_size})::BIGINT AS cell_y"
