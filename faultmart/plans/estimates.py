"""Approximate aggregation jobs that accept a bounded error in exchange for speed."""

from pyspark.sql import DataFrame, SparkSession

from faultmart.analytics import estimates, reports
from faultmart.operators.log_parser import parse_log
from faultmart.operators.mart import count_failures
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import resolve_storage_root
from faultmart.sources.versioned import VersionedTable


def approx_rolling_failing_sensors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct failing sensors per day and rolling four weeks.

    This distinguishes a spreading problem from a few noisy sensors. Sketches are mergeable, so any
    date range can be queried without rescanning the log, typically to within 1%.
    """
    path = f"{resolve_storage_root(spark, root)}/gold/daily_sensor_summaries"
    summaries = VersionedTable(spark, path, estimates.DAILY_SUMMARY_SCHEMA)
    summaries.replace(estimates.daily_summaries(Inputs(spark, data_dir).history))
    return estimates.rolling_failing_sensors(summaries.read())


def approx_failures_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's failures per distinct sensor from the raw log, without building a mart.

    Only sensor ids are parsed. Lines are already aggregated per sensor before the join, so an exact
    distinct count costs no more than a sketch would.
    """
    inputs = Inputs(spark, data_dir)
    counts = count_failures(parse_log(inputs.lines), inputs.pairs, inputs.dimension)
    return reports.sensor_load_by_group(counts.filter("count > 0"))


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide temperature and vibration percentiles per month.

    This reveals fleet-wide drift in a single scan. Each estimate has a rank error of at most 0.05%.
    """
    return estimates.monthly_percentiles(Inputs(spark, data_dir).history)


def approx_flooding_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors that wrote at least 0.1% of a delivery, with estimated line counts.

    Run it before loading to detect sensors that flood the log. A fixed-size sketch finds all heavy
    hitters in a single scan.
    """
    return estimates.find_heavy_hitter_sensors(parse_log(Inputs(spark, data_dir).lines))
