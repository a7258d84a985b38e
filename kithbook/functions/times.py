"""Batch clock and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs take the clock (as-of time) as an argument, so all rows in a write share one timestamp and
# reruns are deterministic. The default is the end of 2024.
DEFAULT_CLOCK = datetime(2025, 1, 1, tzinfo=UTC)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def timestamp_literal(clock: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    if clock.utcoffset() is None:
        raise ValueError(f"the clock {clock} has no time zone")
    return F.lit(clock)


def shift_months(timestamp: datetime, months: int) -> datetime:
    """Add months to a timestamp, clamping the day to the end of the target month."""
    year, month = divmod(12 * timestamp.year + timestamp.month - 1 + months, 12)
    return timestamp.replace(
        year, month + 1, min(timestamp.day, calendar.monthrange(year, month + 1)[1])
    )


def to_micros(duration: timedelta) -> int:
    if duration < timedelta(0):
        raise ValueError(f"the length of time {duration} is negative")
    return duration // timedelta(microseconds=1)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def days_before(clock: datetime, timestamp: Column | str) -> Column:
    """Return the number of UTC calendar days from ``timestamp`` to ``clock``."""
    return F.datediff(utc_date(timestamp_literal(clock)), utc_date(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def parse_instant(text: Column) -> Column:
    """Parse a timestamp like ``2024-11-18T03:57:56.25+05:30``; null if malformed or invalid.

    A plain cast would also accept bare dates, timestamps without a zone and keywords like ``now``.
    """
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
