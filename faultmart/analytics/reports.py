"""Reports over the failure mart. Every log level counts as a failure; null is a valid group key.

Each report accepts the mart, or any rollup of it that keeps `count` and the grouping columns.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import month_of
from faultmart.functions.records import has_time
from faultmart.operators.ranking import with_rank
from faultmart.sources.scratch import materialize


def _sum_failures() -> Column:
    return F.sum("count").alias("failures")


def _count_distinct_sensors() -> Column:
    return F.count_distinct("sensor_id").alias("sensors")


def by_level(mart: DataFrame) -> DataFrame:
    """Count failures per log level."""
    return mart.groupBy("log_level").agg(_sum_failures())


def by_equipment(mart: DataFrame) -> DataFrame:
    """Rank equipment names by failure count, descending."""
    totals = mart.groupBy("equipment_name").agg(_sum_failures())
    return with_rank(totals, "failures", descending=True)


def by_group(mart: DataFrame) -> DataFrame:
    """Rank groups by failure count, ascending, with the mean failures per mart row.

    Requires the mart at daily grain.
    """
    return _aggregate_by_group(mart, mart_rows=F.count("*"))


def _aggregate_by_group(counts: DataFrame, mart_rows: Column) -> DataFrame:
    avg_failures = (F.sum("count") / mart_rows).alias("avg_failures")
    return with_rank(
        counts.groupBy("group_name").agg(_sum_failures(), avg_failures), "failures"
    )


def sensor_load_by_group(mart: DataFrame) -> DataFrame:
    """Compute failures, distinct failing sensors and failures per sensor for each group."""
    totals = mart.groupBy("group_name").agg(_sum_failures(), _count_distinct_sensors())
    return totals.withColumn("failures_per_sensor", F.try_divide("failures", "sensors"))


def per_sensor_by_group(mart: DataFrame) -> DataFrame:
    """Rank groups by failures per distinct failing sensor, ascending."""
    return with_rank(sensor_load_by_group(mart), "failures_per_sensor")


def top_sensors(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top sensors by failures, breaking ties by sensor ID, equipment name and group."""
    tiebreakers = map(F.asc_nulls_last, ["sensor_id", "equipment_name", "group_name"])
    order_cols = [F.desc("failures"), *tiebreakers]
    totals = mart.groupBy("equipment_name", "group_name", "sensor_id").agg(
        _sum_failures()
    )
    position = F.row_number().over(Window.orderBy(*order_cols)).cast("long")
    return totals.orderBy(*order_cols).limit(limit).withColumn("position", position)


def main_reports(mart: DataFrame) -> DataFrame:
    """Union the five main reports, labeled by `report`, from a single scan of the daily mart."""
    keys = ["log_level", "equipment_name", "group_name", "sensor_id"]
    metric_cols = [
        "failures",
        "avg_failures",
        "sensors",
        "failures_per_sensor",
        "position",
    ]
    counts = materialize(
        mart.groupBy(keys).agg(
            F.sum("count").alias("count"), F.count("*").alias("mart_rows")
        )
    )
    reports = {
        "failures_by_level": by_level(counts),
        "failures_by_equipment": by_equipment(counts),
        "failures_by_group": _aggregate_by_group(counts, mart_rows=F.sum("mart_rows")),
        "failures_per_sensor_by_group": per_sensor_by_group(counts),
        "top_failing_sensors": top_sensors(counts),
    }
    labeled_reports = (
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, labeled_reports).select("report", *keys, *metric_cols)


def sensor_ranks(mart: DataFrame, worst: int = 3) -> DataFrame:
    """Return the top sensors by failures per group and equipment name, including all ties."""
    # Spark also applies the rank filter before the shuffle, so large equipment doesn't cause skew.
    rank_window = Window.partitionBy("group_name", "equipment_name").orderBy(
        F.desc("failures")
    )
    return (
        mart.filter("sensor_id IS NOT NULL")
        .groupBy("group_name", "equipment_name", "sensor_id")
        .agg(_sum_failures())
        .withColumn("sensor_rank", F.rank().over(rank_window))
        .filter(F.col("sensor_rank") <= worst)
        .withColumn("sensor_rank", F.col("sensor_rank").cast("long"))
    )


def average_per_period(mart: DataFrame) -> DataFrame:
    """Compute each group's mean failures per year, month and day, excluding empty periods."""
    daily_totals = (
        mart.filter(has_time())
        .groupBy("group_name", "created_at_dt")
        .agg(_sum_failures())
    )
    group_totals = daily_totals.groupBy("group_name").agg(
        F.sum("failures").alias("failures"),
        F.count_distinct(F.year("created_at_dt")).alias("year"),
        F.count_distinct(month_of("created_at_dt")).alias("month"),
        F.count("*").alias("day"),
    )
    per_grain = group_totals.unpivot(
        ["group_name", "failures"], None, "grain", "periods"
    )
    avg_failures = (F.col("failures") / F.col("periods")).alias("avg_failures")
    return per_grain.select("group_name", "grain", "periods", "failures", avg_failures)


def summary_cube(mart: DataFrame) -> DataFrame:
    """Cube failures and distinct sensors by group, month and log level, flagging subtotal rows."""
    flag_names = {
        "group_name": "all_groups",
        "month": "all_months",
        "log_level": "all_levels",
    }
    subtotal_flags = (
        (F.grouping(column) == 1).alias(flag) for column, flag in flag_names.items()
    )
    with_month = mart.withColumn("month", month_of("created_at_dt"))
    return with_month.cube(*flag_names).agg(
        *subtotal_flags, _sum_failures(), _count_distinct_sensors()
    )
