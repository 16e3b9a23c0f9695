"""UTC timestamp arithmetic.

All calculations use Unix epoch time, so results do not depend on the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(
    timestamp: Column | str, period_seconds: int, offset: int = 0
) -> Column:
    """Truncate `timestamp` to its period start. Periods begin `offset` seconds after midnight."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds - offset, lit(period_seconds))
    )


def next_tick(
    timestamp: Column | str, origin: datetime, interval_seconds: int
) -> Column:
    """Return the index of the first tick at or after `timestamp`, where tick 0 is `origin`."""
    has_fraction = unix_micros(timestamp) % MICROS_PER_SECOND != 0
    elapsed = (
        unix_seconds(timestamp) + has_fraction.cast("int") - int(origin.timestamp())
    )
    return ceil(elapsed / interval_seconds)


def tick_time(tick: Column, origin: datetime, interval_seconds: int) -> Column:
    """Convert a tick index from `next_tick` to a timestamp."""
    return timestamp_seconds(
        tick.cast("bigint") * interval_seconds + int(origin.timestamp())
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed count of minute boundaries crossed: 05:00:59 to 05:01:00 is one minute."""
    return period_number(end, MINUTE) - period_number(start, MINUTE)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed count of hour boundaries crossed: 08:59 to 09:01 is one hour."""
    return period_number(end, HOUR) - period_number(start, HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed elapsed time in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24))
