"""Approximate aggregations that scan the data once and shuffle only mergeable sketches."""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from faultmart import schemas
from faultmart.analytics.readings import unpivot_readings
from faultmart.functions.clock import day_of, month_of
from faultmart.functions.records import has_sensor, has_time

DAILY_SUMMARY_SCHEMA = schemas.table(
    day=schemas.DATE, failures=schemas.COUNT, sensors=BinaryType()
)

# 2^15 registers give a standard error below 0.6% in at most 32 KiB.
_HLL_BITS = 15
# A KLL sketch of this size has a rank error below 0.1% with high probability.
_KLL_SIZE = 4_000
# The error of a frequent-items sketch with m counters is bounded by this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Pre-merge sketches in groups of this many scan tasks, so that no task has to merge them all.
_MERGE_FAN_IN = 256


def daily_summaries(records: DataFrame) -> DataFrame:
    """Compute each day's exact `failures` count and a HyperLogLog sketch of failing `sensors`."""
    return (
        records.filter(has_time() & has_sensor())
        .groupBy(day_of("created_at_dt").alias("day"))
        .agg(
            F.count("*").alias("failures"),
            F.hll_sketch_agg("sensor_id", _HLL_BITS).alias("sensors"),
        )
    )


def failing_sensors_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum failures and estimate distinct sensors over an inclusive range of daily summaries."""
    return summaries.filter(F.col("day").between(start_date, end_date)).agg(
        F.zeroifnull(F.sum("failures")).alias("failures"),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors"),
    )


def rolling_failing_sensors(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct failing sensors for each summary day and its trailing window of `days`."""
    is_current_day = F.col("age") == 0
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("failures"))).alias("failures"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sensors"))).alias(
                "sensors_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias(f"sensors_{days}d"),
        )
        .filter("failures IS NOT NULL")
    )


def monthly_percentiles(records: DataFrame) -> DataFrame:
    """Estimate fleet-wide 50th, 90th and 99th percentiles per month and measure."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    with_month = records.filter(has_time()).withColumn(
        "month", month_of("created_at_dt")
    )
    # Sketch integer hundredths to avoid precision loss, so every estimate is an actual reading.
    sketch = F.kll_sketch_agg_bigint((F.col("reading") * 100).cast("long"), _KLL_SIZE)
    monthly_sketches = (
        unpivot_readings(with_month, "month")
        .groupBy("month", "measure")
        .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
    )
    scaled_values = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(quantiles.values()))
    )
    percentiles = (
        (scaled_values[index] * Decimal("0.01")).cast(schemas.READING).alias(name)
        for index, name in enumerate(quantiles)
    )
    return monthly_sketches.select("month", "measure", "readings", *percentiles)


def find_heavy_hitter_sensors(records: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find sensors that account for at least 1 / `one_in` of the log lines of a `run_date`.

    There are no false negatives. Counts are upper bounds, off by at most 25% of that threshold.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR * 4 * one_in)
    sketch = F.expr(f"approx_top_k_accumulate(sensor_id, {num_counters})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})")
    return (
        records.filter(has_sensor())
        .withColumn("tasks", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("run_date", "tasks")
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        .groupBy("run_date")
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("delivery_lines"))
        .withColumn("heaviest", F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        .select(
            "run_date",
            F.inline("heaviest").alias("sensor_id", "estimated_lines"),
            "delivery_lines",
        )
        .filter(F.col("estimated_lines") * one_in >= F.col("delivery_lines"))
    )
