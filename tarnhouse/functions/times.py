"""Timestamp helpers that are independent of the session time zone. The lake stores UTC times as TIMESTAMP_NTZ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.text import is_full_match

# Pattern for an ISO 8601 timestamp with an offset, and the epoch millisecond bounds of the years 1 to 9999.
ISO_WITH_OFFSET = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def _timestamp_from_epoch(unit: str, quantity: Column) -> Column:
    return F.timestamp_add(
        unit, quantity, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return _timestamp_from_epoch("MICROSECOND", F.unix_micros(timestamp))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        _timestamp_from_epoch("MILLISECOND", millis),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 string with an offset into a UTC timestamp, returning null if it is invalid."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        is_full_match(text, ISO_WITH_OFFSET), as_utc(with_seconds.try_cast("timestamp"))
    )


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would depend on the session time zone and its DST transitions."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")
