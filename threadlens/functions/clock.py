"""Date and time expressions for epoch seconds, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_diff,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
# 1970-01-01 was a Thursday.
EPOCH_WEEKDAY = 3


def weekday(seconds: Column, time_zone: str = "UTC") -> Column:
    """Return the day of the week in ``time_zone``, from 0 (Monday) to 6 (Sunday)."""
    day_offset = floor(pmod(_to_local_seconds(seconds, time_zone), lit(WEEK)) / DAY)
    return ((day_offset + EPOCH_WEEKDAY) % 7).cast("int")


def hour(seconds: Column, time_zone: str = "UTC") -> Column:
    """Return the hour of the day in ``time_zone``, from 0 to 23."""
    return floor(pmod(_to_local_seconds(seconds, time_zone), lit(DAY)) / HOUR).cast(
        "int"
    )


def hour_start(seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the hour."""
    return seconds - pmod(seconds, lit(HOUR))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _unix_epoch())


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to seconds since the Unix epoch."""
    return timestamp_diff("SECOND", _unix_epoch(), utc_time)


def posting_time(time_zone: str = "UTC") -> dict[str, Column]:
    """Return the ``weekday`` and ``hour`` columns derived from a comment's ``created_utc``."""
    created_utc = col("created_utc")
    return {
        "weekday": weekday(created_utc, time_zone),
        "hour": hour(created_utc, time_zone),
    }


def _unix_epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _to_local_seconds(seconds: Column, time_zone: str) -> Column:
    if time_zone == "UTC":
        return seconds
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), time_zone))
