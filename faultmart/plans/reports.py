"""Jobs that compute the mart's reports directly from the stored records.

Each job aggregates the records only to the grain its report needs. The results match running the
same report on the published mart.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from faultmart.analytics import reports
from faultmart.functions.clock import day_of, month_of
from faultmart.operators.mart import count_failures
from faultmart.sources.inputs import Inputs

_TIME_COLUMN = "created_at_dt"


def _counts(spark: SparkSession, data_dir: str, *by: Column | str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return count_failures(inputs.history, inputs.pairs, inputs.dimension, *by)


def failures_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by log level.

    Levels are not normalized, so any nonstandard level from a collector appears in the result.
    """
    return reports.by_level(_counts(spark, data_dir, "log_level"))


def failures_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by equipment name, in descending order.

    Use this to prioritize maintenance. Equipment with the same name is aggregated into one row, and
    failures of unknown or unnamed equipment are grouped under null.
    """
    return reports.by_equipment(_counts(spark, data_dir))


def failures_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's total failures and mean failures per mart row, in ascending order.

    The total measures the group's failure volume. The mean measures how often a sensor fails on
    days when it has at least one failure.
    """
    return reports.by_group(
        _counts(spark, data_dir, "log_level", day_of(_TIME_COLUMN).alias(_TIME_COLUMN))
    )


def failures_per_sensor_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's failures per distinct failing sensor, in ascending order.

    This makes groups of different sizes comparable. Sensors with no log records are excluded.
    """
    return reports.per_sensor_by_group(_counts(spark, data_dir))


def top_failing_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the most failures, with their equipment name and group.

    These should be inspected first. Sensors on unknown equipment are included in the ranking.
    """
    return reports.top_sensors(_counts(spark, data_dir))


def sensor_rank_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sensors by failures per equipment name and group, including ties.

    Unlike the fleet-wide top ten, this gives each equipment's crew its own shortlist.
    """
    return reports.sensor_ranks(_counts(spark, data_dir))


def group_average_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's mean failure count per year, month and day.

    Use this for budgeting. Periods in which the group has no log records are excluded.
    """
    return reports.average_per_period(
        _counts(spark, data_dir, day_of(_TIME_COLUMN).alias(_TIME_COLUMN))
    )


def failure_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of failure and distinct failing sensor counts by group, month and log level.

    Distinct counts are not additive, so dashboards need every subtotal precomputed. The `all_*`
    flags distinguish subtotals from actual null values.
    """
    return reports.summary_cube(
        _counts(
            spark, data_dir, "log_level", month_of(_TIME_COLUMN).alias(_TIME_COLUMN)
        )
    )
