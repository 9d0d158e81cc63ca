"""Represent calendar months as consecutive integers so that schedules can use integer arithmetic."""

from __future__ import annotations


def month_index(date: str) -> str:
    """Return the index of the month containing ``date``, counted from January of year 0."""
    return f"(year({date}) * 12L + month({date}) - 1)"


def last_whole_month(date: str) -> str:
    """Return the index of the last month that ends on or before ``date``."""
    return f"({month_index(f'date_add({date}, 1)')} - 1)"


def month_end(index: str) -> str:
    """Return the last day of the month with the given index."""
    return f"add_months(DATE '1970-01-31', int({index} - 1970 * 12))"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months between two dates, ignoring days: January 31 to February 1 is 1."""
    return f"({month_index(end)} - {month_index(start)})"


def to_utc_wall_clock(timestamp: str) -> str:
    """Convert a timestamp to a UTC ``TIMESTAMP_NTZ`` in whole seconds, regardless of the session time zone."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * unix_seconds({timestamp}))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyyMMdd-HHmmss`` in UTC. Avoids ``date_format``, which uses the session time zone."""
    return f"translate(string({to_utc_wall_clock(timestamp)}), ' -:', '-')"
