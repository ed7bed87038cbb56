"""Date and time expressions for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert their input using the session time
zone, which shifts timestamps that fall into a daylight-saving gap. These helpers are independent of
the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailgrid.model import Season

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a timestamp literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("long")


def epoch_seconds(ts: Column | str = "ts") -> Column:
    return seconds_between(start_of_day(_EPOCH), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    return start_of_day(_EPOCH) + seconds.cast("interval second")


def period_index(period_seconds: float, ts: Column | str = "ts") -> Column:
    """Return the index of the tumbling window of length ``period_seconds`` that contains ``ts``."""
    return F.floor(epoch_seconds(ts) / period_seconds)


def period_start(period_seconds: int, ts: Column | str = "ts") -> Column:
    return from_epoch_seconds(period_index(period_seconds, ts) * period_seconds)


def calendar_date(ts: Column | str = "ts") -> Column:
    return _to_column(ts).cast("date")


def month_start(ts: Column | str = "ts") -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(calendar_date(ts), "month")


def month_index(ts: Column | str = "ts") -> Column:
    """Return the number of months since January of year 0."""
    return F.year(calendar_date(ts)) * 12 + F.month(calendar_date(ts)) - 1


def is_workday(ts: Column | str = "ts") -> Column:
    """Check whether ``ts`` falls on Monday to Friday. Holidays count as workdays."""
    return F.weekday(calendar_date(ts)) < 5


def in_season(season: Season, ts: Column | str = "ts") -> Column:
    """Check whether ``ts`` is in ``season``, using range filters that allow predicate pushdown."""
    ts_col = _to_column(ts)
    year_offset, end_month_index = divmod(season.last_month, 12)
    range_conditions = (
        (ts_col >= start_of_day(date(year, season.first_month, 1)))
        & (ts_col < start_of_day(date(year + year_offset, end_month_index + 1, 1)))
        for year in season.years
    )
    return reduce(or_, range_conditions)


def is_workday_in_years(years: Sequence[int], ts: Column | str = "ts") -> Column:
    return in_season(Season(tuple(years)), ts) & is_workday(ts)


def day_name(ts: Column | str = "ts") -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(calendar_date(ts)))


def year_label(ts: Column | str = "ts") -> Column:
    return _zero_padded(F.year(calendar_date(ts)), 4)


def month_label(ts: Column | str = "ts") -> Column:
    return _zero_padded(F.month(calendar_date(ts)), 2)


def date_label(ts: Column | str = "ts") -> Column:
    """Format the date as ``dd-MM-yyyy``."""
    day = _zero_padded(F.dayofmonth(calendar_date(ts)), 2)
    return F.concat(day, F.lit("-"), month_label(ts), F.lit("-"), year_label(ts))


def _zero_padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
