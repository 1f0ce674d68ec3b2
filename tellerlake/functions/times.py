"""Arithmetic, parsing and formatting for TIMESTAMP_NTZ values in UTC.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a DST gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)

# Group 1 captures the date and optional time of day, excluding any time zone suffix.
_ISO_TIME = r"^\s*(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\s*$"


def as_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a TIMESTAMP_NTZ literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(' ')}'")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 string, ignoring any UTC offset. Return null for invalid input."""
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    min_millis, max_millis = (
        (bound - EPOCH) // MILLISECOND for bound in (datetime.min, datetime.max)
    )
    return time_literal(EPOCH) + F.when(
        millis.between(min_millis, max_millis), millis
    ) * F.lit(MILLISECOND)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return time_literal(EPOCH) + F.unix_micros(timestamp) * F.lit(MICROSECOND)


def count_whole_units(interval: Column, unit: timedelta) -> Column:
    """Divide ``interval`` by ``unit``, truncating towards zero."""
    return F.call_function("div", interval, F.lit(unit))


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return count_whole_units(time - time_literal(EPOCH), MICROSECOND)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return count_whole_units(end - start, MICROSECOND) / 1e6


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket containing ``time``, counted from year 1."""
    return count_whole_units(time - time_literal(datetime.min), width)


def start_of_hour(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.hour(time) * F.lit(
        timedelta(hours=1)
    )


def start_of_month(time: Column) -> Column:
    """Truncate ``time`` to the first day of the month, as a date."""
    return F.trunc(time.cast("date"), "month")


def format_timestamp_micros(time: Column) -> Column:
    """Format as ``2025-01-02 03:04:05.000000``, always with six fractional digits."""
    micros = F.pmod(epoch_micros(time), F.lit(1_000_000)).cast("string")
    return F.concat(
        F.substring_index(time.cast("string"), ".", 1),
        F.lit("."),
        F.lpad(micros, 6, "0"),
    )


def iso_text(time: Column) -> Column:
    """Text like ``2025-04-20T10:00:00.123000+00:00``, without the fraction when that is zero."""
    text = F.replace(format_timestamp_micros(time), F.lit(" "), F.lit("T"))
    return F.concat(F.replace(text, F.lit(".000000"), F.lit("")), F.lit("+00:00"))
