"""Timestamp parsing, arithmetic and conversion to UTC or local dates and times."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

PACIFIC = "America/Los_Angeles"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = (
    rf"{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
)


def parse_timestamp(text: str, separator: str = "T") -> Column:
    """Parse a column of ISO 8601 text with seconds and an offset. Invalid values become null.

    A plain cast is too lenient: it accepts dates without a time and times without a zone.
    """
    # The cast only supports offsets up to 18 hours, so larger ones are applied manually.
    local_micros = (
        f"unix_micros(try_cast(left({text}, length({text}) - 6) || 'Z' AS timestamp))"
    )
    offset = f"bigint(try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)) * 60000000"
    parsed = f"coalesce(try_cast({text} AS timestamp), timestamp_micros({local_micros} - {offset}))"
    return expr(
        rf"if({text} RLIKE r'\A{_DATE_PATTERN}{separator}{_TIME_PATTERN}\z', {parsed}, NULL)"
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, timedelta(hours=1)) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def local_date(timestamp: Column | str, zone: Column | str = PACIFIC) -> Column:
    """Return the date of a timestamp in a time zone."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def local_week(timestamp: Column | str, zone: Column | str = PACIFIC) -> Column:
    """Return the Monday that starts a timestamp's week in a time zone."""
    return trunc(local_date(timestamp, zone), "week")


def local_hour(timestamp: Column | str, zone: Column | str = PACIFIC) -> Column:
    """Return the hour of the day (0 to 23) of a timestamp in a time zone."""
    hours = time_bucket(from_utc_timestamp(timestamp, zone), timedelta(hours=1))
    return pmod(hours, lit(24)).cast("int")


def format_local_timestamp(
    timestamp: Column | str, zone: Column | str = PACIFIC
) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss`` in a time zone, truncated to seconds."""
    seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", seconds, epoch).cast("string")
