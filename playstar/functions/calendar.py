"""Calendar parts of epoch-millisecond times, with no time zone applied.

A time ``ts`` (epoch milliseconds) is read as the wall clock
``1970-01-01 00:00:00 + (ts div 1000) seconds``: whole seconds truncated toward
zero, no zone and no daylight saving. The parts are computed from integers and
``DateType`` values only, so they never depend on the session time zone and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column, divisor: int) -> Column:
    """Integral division truncating toward zero, like SQL ``div``."""
    return F.call_function("div", c.cast("long"), F.lit(divisor).cast("long"))


def floor_div(c: Column, divisor: int) -> Column:
    """Integral division rounding toward minus infinity, exact for all longs."""
    c = c.cast("long")
    return int_div(c - F.pmod(c, F.lit(divisor).cast("long")), divisor)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a millisecond time, truncated toward zero (-1500 gives -1)."""
    return int_div(_col(ts), 1000)


def event_day(ts: Column | str) -> Column:
    """Calendar date of the wall clock of ``ts``, as a ``DateType`` value."""
    days = floor_div(epoch_seconds(ts), SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0-23, of the wall clock of ``ts``."""
    return int_div(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY).cast("long")), 3600).cast("int")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    # dayofweek: Sunday 1 .. Saturday 7; days since Monday = (dayofweek + 5) mod 7.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def month_of(ts: Column | str) -> Column:
    """Month, 1-12, of the wall clock of ``ts``."""
    return F.month(event_day(ts))


def year_of(ts: Column | str) -> Column:
    """Calendar year of the wall clock of ``ts``."""
    return F.year(event_day(ts))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """The six parts of the time dimension, keyed by column name.

    hour 0-23, day of month 1-31, ISO-8601 week 1-53, month 1-12, calendar year,
    and weekday 0-6 with Sunday 0.
    """
    day = event_day(ts)
    return {
        "hour": hour_of(ts),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": (F.dayofweek(day) - 1).cast("int"),
    }
