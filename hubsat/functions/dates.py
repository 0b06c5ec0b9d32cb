"""Date keys and calendar attributes as built-in Spark expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar the marts use by default: 365 * 6 days from 2020-01-01.
DEFAULT_CALENDAR_START = dt.date(2020, 1, 1)
DEFAULT_CALENDAR_DAYS = 365 * 6


def timestamp_ntz_lit(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal with the same wall-clock time as ``value``.

    Built from text, so neither the Python process's zone nor the session's
    zone shifts it (a plain ``lit(datetime)`` is a zoned timestamp).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_array(values: Sequence[dt.datetime]) -> Column:
    """An array literal of timestamps without a zone, such as the times of all loads."""
    return F.array(*map(timestamp_ntz_lit, values)).cast("array<timestamp_ntz>")


def date_key(col: Column) -> Column:
    """The ``yyyymmdd`` integer of a date."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def calendar_key(
    col: Column,
    start: dt.date = DEFAULT_CALENDAR_START,
    days: int = DEFAULT_CALENDAR_DAYS,
) -> Column:
    """Date key of ``col`` when the calendar holds that day, else NULL.

    Equal to a left join with the generated calendar on its unique date key,
    but computed in place: no join, no shuffle, no broadcast.
    """
    last = start + dt.timedelta(days=days - 1)
    inside = (col >= F.lit(start)) & (col <= F.lit(last))
    return F.when(inside, date_key(col))


def iso_day_of_week(col: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col) + 1).cast("int")
