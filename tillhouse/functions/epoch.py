"""SQL expression builders for converting timestamps and dates to and from Unix epoch values.

Timestamps are ``timestamp_ntz`` values in UTC. The conversions never cast through time-zone-aware
timestamps, so results are independent of the session time zone.
"""

from __future__ import annotations

from tillhouse.functions.sql import Sql

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def from_micros(count: Sql) -> Sql:
    """Convert epoch microseconds to a timestamp, or null outside the years 1 to 9999."""
    return f"IF({count} BETWEEN {_MIN_EPOCH_MICROS} AND {_MAX_EPOCH_MICROS}, timestampadd(MICROSECOND, {count}, {_EPOCH}), NULL)"


def from_millis(count: Sql) -> Sql:
    return from_micros(f"try_multiply({count}, 1000L)")


def from_days(count: Sql) -> Sql:
    return f"date_from_unix_date({count})"


def micros(time: Sql) -> Sql:
    """Convert a timestamp to epoch microseconds."""
    # Avoid ``timestampdiff``: it shifts timestamps that fall in a DST gap of the session time zone.
    return f"div({time} - {_EPOCH}, INTERVAL '0.000001' SECOND)"


def millis(time: Sql) -> Sql:
    """Convert a timestamp to epoch milliseconds, rounding toward negative infinity."""
    return f"div({micros(time)} - pmod({micros(time)}, 1000), 1000)"


def days(day: Sql) -> Sql:
    return f"unix_date({day})"


def now() -> Sql:
    """Return the current query's start timestamp, which is the same for every row."""
    return from_micros("unix_micros(current_timestamp())")
