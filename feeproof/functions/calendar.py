"""Calendar expressions that are independent of the session time zone."""

from __future__ import annotations

# The first day of an operation's month.
MONTH = "trunc(operation_date, 'month')"

MICROSECONDS_PER_HOUR = 3_600_000_000


def utc_slot(timestamp: str, hours: int) -> str:
    """Return SQL for a timestamp's time bucket index, counting `hours`-hour buckets from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    width = hours * MICROSECONDS_PER_HOUR
    return f"({micros} - pmod({micros}, {width})) DIV {width}"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int({utc_slot(timestamp, 24)}))"
