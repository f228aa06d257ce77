"""Date and time arithmetic on timezone-naive timestamps.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)


def timestamp_literal(text: str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(text).cast("timestamp_ntz")


def day_of(time_col: str) -> Column:
    """Return the date of the timestamp."""
    return F.col(time_col).cast("date")


def month_of(time_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(time_col), "month")


def month_label(time_col: str) -> Column:
    """Return the month as yyyy-MM, or 'unknown' for a null timestamp."""
    return F.coalesce(
        F.substring(day_of(time_col).cast("string"), 1, 7), F.lit("unknown")
    )


def day_numbers_between(start: Column, end: Column) -> Column:
    """Return an array of the epoch days from `start` to `end`, inclusive."""
    return F.sequence(F.unix_date(start.cast("date")), F.unix_date(end.cast("date")))


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket; buckets are aligned to midnight."""
    elapsed_seconds = (F.col(time_col) - timestamp_literal("0001-01-01")).cast("long")
    return F.floor(elapsed_seconds / width.total_seconds())


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return timestamp_literal("0001-01-01") + F.lit(width) * bucket


def to_epoch_micros(time_col: str) -> Column:
    """Return the exact number of microseconds since the Unix epoch."""
    seconds = (F.col(time_col) - timestamp_literal("1970-01-01")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
