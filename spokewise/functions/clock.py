"""Arithmetic on the feed's TIMESTAMP_NTZ values.

`date_trunc`, `timestampdiff` and `unix_micros` convert these values using the session time zone,
which distorts results around daylight saving transitions. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def interval_seconds(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    epoch_seconds = seconds_between(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )
    return (epoch_seconds * MICROS_PER_SECOND).cast("bigint")


def extract_date(timestamp: Column) -> Column:
    """Return the date part of `timestamp`."""
    return timestamp.cast("date")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return extract_date(timestamp).cast("timestamp_ntz") + interval_seconds(
        F.hour(timestamp) * 3600
    )
