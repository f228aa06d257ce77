"""Failure distributions by day, hour of the week and sensor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import day_of
from faultmart.functions.records import has_sensor, has_time, is_error
from faultmart.operators.attribution import get_current_groups, join_to_equipment

_HOURS_PER_WEEK = 168


def failures_per_period(
    records: DataFrame, sensor_mapping: DataFrame, period: Column, period_alias: str
) -> DataFrame:
    """Count `failures` per equipment and period, omitting periods with no failures."""
    per_sensor = (
        records.filter(has_time())
        .groupBy("sensor_id", period.alias(period_alias))
        .count()
    )
    return (
        join_to_equipment(per_sensor, sensor_mapping)
        .groupBy("equipment_id", period_alias)
        .agg(F.sum("count").alias("failures"))
    )


def daily_failure_counts(records: DataFrame, sensor_mapping: DataFrame) -> DataFrame:
    """Count `failures` per equipment and `day`, omitting days with no failures.

    A per-equipment window over the result holds at most one row per calendar day.
    """
    return failures_per_period(records, sensor_mapping, day_of("created_at_dt"), "day")


def daily_series(records: DataFrame, sensor_mapping: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per equipment, with rolling totals and failure streaks.

    Each series runs from the equipment's first failure to its last.
    """
    equipment_window = Window.partitionBy("equipment_id").orderBy("day")
    cumulative_window = equipment_window.rowsBetween(Window.unboundedPreceding, 0)
    gap_end_day = F.coalesce(F.lead("day").over(equipment_window) - 1, "day")
    gap_filled = (
        daily_failure_counts(records, sensor_mapping)
        .withColumn("quiet_days", F.datediff(gap_end_day, "day"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "equipment_id",
            F.date_add("day", "offset").alias("day"),
            F.when(F.col("offset") == 0, F.col("failures"))
            .otherwise(0)
            .alias("failures"),
        )
    )
    zero_failure_day = F.when(F.col("failures") == 0, F.col("day"))
    day_before_streak = F.coalesce(
        F.max(zero_failure_day).over(cumulative_window),
        F.min("day").over(cumulative_window) - 1,
    )
    running_totals = gap_filled.withColumns(
        {
            "total": F.sum("failures").over(cumulative_window),
            "before_streak": day_before_streak,
        }
    )
    rolling_sums = (
        (F.col("total") - F.lag("total", days, 0).over(equipment_window)).alias(
            f"failures_{days}d"
        )
        for days in (7, 28)
    )
    streak = F.datediff("day", "before_streak").cast("long").alias("streak_days")
    return running_totals.select(
        "equipment_id", "day", "failures", *rolling_sums, streak
    )


def detect_spikes(
    records: DataFrame,
    sensor_mapping: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_failures: int = 10,
) -> DataFrame:
    """Find days more than `z_threshold` standard deviations above the equipment's trailing mean.

    Days with no failures add nothing to a sum or a sum of squares, so no gap filling is needed.
    The comparison uses integer arithmetic, so rounding never flags a day exactly on the threshold.
    """
    equipment_window = Window.partitionBy("equipment_id").orderBy("day_no")
    baseline_window = equipment_window.rangeBetween(-baseline_days, -1)
    count = F.col("failures").cast("decimal(18,0)")
    daily_stats = (
        daily_failure_counts(records, sensor_mapping)
        .withColumns({"day_no": F.unix_date("day"), "square": count * count})
        .withColumns(
            {
                "age": F.col("day_no") - F.min("day_no").over(equipment_window),
                "total": F.zeroifnull(F.sum("failures").over(baseline_window)).cast(
                    "decimal(18,0)"
                ),
                "squares": F.zeroifnull(F.sum("square").over(baseline_window)),
            }
        )
    )
    # The deviation from the mean is scaled by `baseline_days`, and the variance by its square.
    scaled_deviation = count * baseline_days - F.col("total")
    scaled_variance = F.col("squares") * baseline_days - F.col("total") * F.col("total")
    return (
        daily_stats.filter(
            (F.col("failures") >= min_failures) & (F.col("age") >= baseline_days)
        )
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "equipment_id",
            "day",
            "failures",
            (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_std"),
        )
    )


def sensor_pareto(records: DataFrame) -> DataFrame:
    """Classify sensors by cumulative failure share: A (first 80%), B (next 15%) or C (the rest).

    Shares are accumulated over the distinct failure counts (at most sqrt(2n) for n records) and
    then joined back to the sensors.
    """
    sensor_counts = (
        records.filter(has_sensor())
        .groupBy("sensor_id")
        .agg(F.count("*").alias("failures"))
    )
    cumulative_window = Window.orderBy(F.desc("failures"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum("held").over(cumulative_window)
    total = F.sum("held").over(total_window)
    scaled_prior_total = (running_total - F.col("held")) * 100
    priority = (
        F.when(scaled_prior_total < total * 80, "A")
        .when(scaled_prior_total < total * 95, "B")
        .otherwise("C")
    )
    classes = (
        sensor_counts.groupBy("failures")
        .agg(F.sum("failures").alias("held"))
        .select(
            "failures",
            (running_total / total).alias("cumulative_share"),
            priority.alias("priority"),
        )
    )
    return sensor_counts.join(classes, "failures").select("sensor_id", *classes.columns)


def error_hour_profile(
    records: DataFrame, sensor_mapping: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Count errors per group for each of the 168 hours of the week; weekday 1 is Monday."""
    hour_of_week = F.weekday(day_of("created_at_dt")) * 24 + F.hour("created_at_dt")
    per_sensor = (
        records.filter(is_error())
        .groupBy("sensor_id", hour_of_week.alias("slot"))
        .count()
    )
    sensor_groups = (
        sensor_mapping.join(get_current_groups(dimension), "equipment_id")
        .select("sensor_id", "group_name")
        .distinct()
    )
    errors = F.zeroifnull(F.try_element_at("by_slot", F.col("slot")))
    return (
        per_sensor.join(sensor_groups, "sensor_id")
        .groupBy("group_name", "slot")
        .agg(F.sum("count").alias("errors"))
        .groupBy("group_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "errors"))).alias(
                "by_slot"
            ),
            F.sum("errors").alias("total"),
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
        .select(
            "group_name",
            F.expr("slot DIV 24 + 1").cast("int").alias("weekday"),
            (F.col("slot") % 24).alias("hour"),
            errors.alias("errors"),
            (errors / F.col("total")).alias("share"),
        )
    )
