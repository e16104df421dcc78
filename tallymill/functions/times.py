"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice timestamp format used in retail exports.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"

SECONDS_PER_DAY = 86_400

_ISO_MINUTE = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECOND = _ISO_MINUTE + r":\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_time(text: Column, pattern: str = INVOICE_TIME_FORMAT) -> Column:
    """Trim and parse text as a UTC timestamp, returning null if it does not match the pattern."""
    return F.try_to_timestamp(
        F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for other input.

    A plain cast would also accept a year alone, or a time of day with the date defaulted to today.
    """
    text = F.trim(text)
    normalised = (
        F.when(text.rlike(rf"{_ISO_SECOND}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_SECOND}{_ISO_OFFSET}\z"), text)
        .when(text.rlike(rf"{_ISO_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"{_ISO_MINUTE}{_ISO_OFFSET}\z"),
            F.regexp_replace(text, _ISO_MINUTE, "$0:00"),
        )
    )
    return normalised.try_cast("timestamp")


def epoch_day(timestamp: Column) -> Column:
    """Return a timestamp's UTC date as the number of days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def days_between(start: Column, end: Column) -> Column:
    """Count the calendar days between two timestamps: 23:59 to 00:01 is one day."""
    return epoch_day(end) - epoch_day(start)


def floor_time(timestamp: Column, window_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    )


def parse_duration(text: str) -> Column:
    """Parse a Spark window duration string, such as ``2 minutes``, as an interval."""
    return F.expr(f"INTERVAL {text}")


def duration_micros(text: str) -> int:
    """Convert a Spark window duration string to microseconds."""
    parts = re.findall(r"([0-9.]+)\s*([a-z]+?)s?\b", text.lower())
    duration = timedelta(**{f"{unit}s": float(count) for count, unit in parts})
    return duration // timedelta(microseconds=1)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a number of elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * 1_000_000
    )
