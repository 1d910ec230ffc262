"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS date)"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({to_date(timestamp)}, 'month')"


def subtract_months(timestamp: str, months: int) -> str:
    """Subtract calendar months from a timestamp, clamping to the last day of the target month."""
    return f"({timestamp} - INTERVAL '{months:d}' MONTH)"


def subtract_days(timestamp: str, days: int) -> str:
    """Subtract whole days from a timestamp."""
    return f"({timestamp} - INTERVAL '{days:d}' DAY)"


def add_hours(timestamp: str, hours: int) -> str:
    """Add whole hours to a timestamp."""
    return f"({timestamp} + INTERVAL '{hours:d}' HOUR)"


def days_between(start: str, end: str) -> str:
    """Return the number of days between two timestamps, ignoring the time of day."""
    return f"datediff({to_date(end)}, {to_date(start)})"


def months_between(start: str, end: str) -> str:
    """Return the number of months between two dates, ignoring the day of the month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def seconds_since_day_start(start: str, end: str) -> str:
    """Return the whole seconds from 00:00 on the date of ``start`` to ``end``."""
    return f"CAST({end} - CAST({to_date(start)} AS timestamp_ntz) AS bigint)"
