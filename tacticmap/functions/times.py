"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Reader and writer options that let timestamps round-trip through text formats.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def time_bucket(column: str, bucket_micros: int) -> Column:
    """Return a timestamp's bucket index since the Unix epoch, for buckets of ``bucket_micros``."""
    epoch_micros = f"unix_micros({column})"
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {bucket_micros})) div {bucket_micros}"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(column, DAY))


def utc_midnight(column: str) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return expr(f"timestamp_micros(unix_date({column}) * {DAY})")
