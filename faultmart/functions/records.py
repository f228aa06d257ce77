"""Filter predicates for failure records, and an exact mean for their readings."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultmart.functions.clock import timestamp_literal
from faultmart.schemas import READING


def has_time() -> Column:
    """Match records whose timestamp was parsed successfully."""
    return F.col("created_at_dt").isNotNull()


def has_sensor() -> Column:
    """Match records whose sensor id is neither null nor empty."""
    return F.col("sensor_id") != ""


def is_error() -> Column:
    """Match ERROR records that have a timestamp."""
    return (F.col("log_level") == "ERROR") & has_time()


def is_warning() -> Column:
    """Match WARNING records that have a timestamp."""
    return (F.col("log_level") == "WARNING") & has_time()


def is_valid_reading(reading_col: str) -> Column:
    """Match readings that are neither null nor 0.00, the stored value for `err`."""
    return F.col(reading_col) != 0


def has_complete_readings() -> Column:
    """Match records with a sensor id and valid temperature and vibration readings."""
    return (
        has_sensor() & is_valid_reading("temperature") & is_valid_reading("vibration")
    )


def in_years(years: Iterable[int]) -> Column:
    """Match records in the given years; unlike `year()`, range filters push down to Parquet."""
    ts = F.col("created_at_dt")
    year_filters = (
        (ts >= timestamp_literal(f"{year:04}-01-01"))
        & (ts < timestamp_literal(f"{year + 1:04}-01-01"))
        for year in years
    )
    return reduce(or_, year_filters, F.lit(False))


def mean_reading(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half away from zero to two places; null without readings.

    `avg` rounds to six places first, which can cause double-rounding errors once a group has ten
    thousand readings. This division keeps twelve places, which is exact up to ten billion readings.
    """
    return F.when(count > 1, total / count).otherwise(total).cast(READING)
