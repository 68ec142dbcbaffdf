"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestamp_diff`` use the session time zone and are off by an hour around
daylight saving transitions. These helpers do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(moment: Column | str) -> Column:
    return as_column(moment).cast("date")


def month_label(moment: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring(as_date(moment).cast("string"), 1, 7)


def month_index(year_month: Column | str) -> Column:
    """Convert ``YYYY-MM`` to an integer index where consecutive months differ by one."""
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(
        year_month, 6, 2
    ).cast("int")


def hour_start(moment: Column | str) -> Column:
    return as_date(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def next_midnight(moment: Column | str) -> Column:
    """Return midnight at the start of the day after the timestamp."""
    return F.date_add(as_date(moment), 1).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, negative if ``end`` is before ``start``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods, truncated toward zero, rather than calendar day boundaries."""
    return F.call_function("div", seconds_between(start, end), F.lit(SECONDS_PER_DAY))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the day."""
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    """Return midnight at the start of the next day."""
    return start_of_day(day) + timedelta(days=1)


def parse_day(value: date | str) -> date:
    """Parse a date or a strict ``YYYY-MM-DD`` string, raising ``ValueError`` for anything else."""
    try:
        parsed_date = date.fromisoformat(str(value))
    except ValueError:
        parsed_date = None
    if parsed_date is None or parsed_date.isoformat() != str(value):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return parsed_date
