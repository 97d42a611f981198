"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds with microsecond precision.
SECONDS_TYPE = "decimal(20,6)"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (end - start).cast(SECONDS_TYPE)


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, without rounding."""
    return (seconds_between(start, end) * 1000).cast("double")


def latency_ms(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, rounded half-even to two decimal places."""
    return F.bround(seconds_between(start, end) * 1000, 2).cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds as an exact decimal."""
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_add(
        "MICROSECOND", (seconds.cast(SECONDS_TYPE) * 1_000_000).cast("bigint"), _epoch()
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
