"""Date and time helpers for timezone-naive timestamps.

Source timestamps have no time zone. Formatting or truncating them directly would convert them
through the session time zone and shift values in a daylight-saving gap, so these helpers avoid it.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal comparable to source timestamps without a cast."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def is_on_or_before(ts_col: str, end_date: date) -> Column:
    """Return whether ``ts_col`` falls on or before ``end_date``."""
    return F.col(ts_col) < start_of_day(end_date + timedelta(days=1))


def is_in_date_range(ts_col: str, start_date: date, end_date: date) -> Column:
    """Return whether ``ts_col`` falls between ``start_date`` and ``end_date``, inclusive."""
    return (F.col(ts_col) >= start_of_day(start_date)) & is_on_or_before(
        ts_col, end_date
    )


def format_date(ts_col: Column | str, pattern: str) -> Column:
    """Format the date part of ``ts_col`` using ``pattern``."""
    return F.date_format(F.to_date(ts_col), pattern)


def format_time(ts_col: str) -> Column:
    """Format the time of day as HH:mm:ss."""
    return F.substring(F.substring_index(F.col(ts_col).cast("string"), " ", -1), 1, 8)


def month_key(ts_col: Column | str) -> Column:
    """Format the month as yyyyMM."""
    return format_date(ts_col, "yyyyMM")


def month_start(ts_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(ts_col), "month")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(ts_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts_col)
    )


def days_between(start_col: Column | str, end_col: Column | str) -> Column:
    """Return signed calendar days from ``start_col`` to ``end_col``, ignoring the time of day."""
    return F.datediff(F.to_date(end_col), F.to_date(start_col))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return signed seconds from ``start_col`` to ``end_col``, with microsecond precision."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")
