"""UTC date and time functions for timestamp columns.

Spark's ``to_date`` and ``hour`` depend on the session time zone. These functions use epoch time
instead, so a record is assigned to the same date partition on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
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
MICROS_PER_SECOND = 1_000_000


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, counting intervals of ``bucket_seconds`` from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_date_string(timestamp: Column | str) -> Column:
    """Return the UTC date as yyyy-MM-dd, the format used in partition folder names."""
    return utc_date(timestamp).cast("string")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day (0-23)."""
    return pmod(time_slot(timestamp, HOUR), 24).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday in UTC (Monday = 1, Sunday = 7). The offset is 3 because the epoch was a Thursday."""
    return (pmod(time_slot(timestamp, DAY) + 3, 7) + 1).cast("int")


def day_start(date_str: str) -> Column:
    """Return the timestamp of midnight UTC at the start of a yyyy-MM-dd date."""
    return lit(f"{date_str}T00:00:00Z").cast("timestamp")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_slot(timestamp, HOUR) * HOUR)


def within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) <= seconds * MICROS_PER_SECOND
