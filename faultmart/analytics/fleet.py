"""Fleet changes over time and their impact on failures."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import HOUR, month_of, seconds_between, time_bucket
from faultmart.functions.records import has_time
from faultmart.operators.attribution import (
    OWNER_COLUMNS,
    deduplicate_pairs,
    join_to_equipment,
)
from faultmart.operators.deliveries import build_delivery_calendar
from faultmart.operators.histories import VERSION_ORDER, find_group_changes
from faultmart.operators.joins import Lookup
from faultmart.operators.ordered import running_min, running_sum, prefix_scan
from faultmart.operators.scd2 import deduplicate_snapshots
from faultmart.sources.scratch import materialize


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find equipment added, removed, renamed or regrouped between consecutive snapshots."""
    deduplicated = deduplicate_snapshots(snapshots).join(
        build_delivery_calendar(snapshots), "run_date"
    )
    state = F.struct("name", "group_name")
    old = deduplicated.select(
        F.col("next_run_date").alias("run_date"), "equipment_id", state.alias("old")
    )
    new = deduplicated.filter("delivery_no > 0").select(
        "run_date", "equipment_id", state.alias("new")
    )
    is_renamed = F.expr("old.name IS DISTINCT FROM new.name")
    is_regrouped = F.expr("old.group_name IS DISTINCT FROM new.group_name")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(is_renamed & is_regrouped, "both")
        .when(is_renamed, "renamed")
        .when(is_regrouped, "regrouped")
    )
    return (
        old.filter("run_date IS NOT NULL")
        .join(new, ["run_date", "equipment_id"], "full")
        .select(
            "run_date",
            "equipment_id",
            change_type.alias("change_type"),
            F.col("old.name").alias("old_name"),
            F.col("new.name").alias("new_name"),
            F.col("old.group_name").alias("old_group"),
            F.col("new.group_name").alias("new_group"),
        )
        .filter("change_type IS NOT NULL")
    )


def assignment_history(sensor_lists: DataFrame) -> DataFrame:
    """Build an SCD2 history with a row per sensor-equipment pair and run of consecutive deliveries.

    `valid_to` is the date of the first delivery that no longer lists the pair.
    """
    pair_window = Window.partitionBy("sensor_id", "equipment_id").orderBy("delivery_no")
    return (
        deduplicate_pairs(
            sensor_lists.filter("equipment_id IS NOT NULL"), by=["run_date"]
        )
        .join(build_delivery_calendar(sensor_lists), "run_date")
        .withColumn(
            "missed_so_far", F.col("delivery_no") - F.row_number().over(pair_window)
        )
        .groupBy("sensor_id", "equipment_id", "missed_so_far")
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max_by("next_run_date", "delivery_no").alias("valid_to"),
            F.bool_or(F.isnull("next_run_date")).alias("current"),
            F.count("*").alias("deliveries"),
        )
        .drop("missed_so_far")
    )


def monthly_failure_rate(
    records: DataFrame, pairs: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compute failures per equipment by group and month, using the fleet as of month end."""
    with_month = records.filter(has_time()).select(
        "sensor_id", month_of("created_at_dt").alias("month")
    )
    monthly_counts = materialize(with_month.groupBy("sensor_id", "month").count())
    failures = (
        join_to_equipment(monthly_counts, pairs)
        .groupBy("equipment_id", "month")
        .agg(F.sum("count").alias("failures"))
    )
    months = monthly_counts.select(F.collect_set("month"))
    active_months = F.filter(
        "months",
        lambda month: (month_of("valid_from") <= month)
        & (month < month_of("valid_to")),
    )
    fleet = (
        dimension.withColumn("months", months.scalar())
        .withColumn("month", F.explode(active_months))
        .groupBy("equipment_id", "month")
        .agg(F.max_by("group_name", F.struct(*VERSION_ORDER)).alias("group_name"))
    )
    return (
        fleet.join(failures, ["equipment_id", "month"], "left")
        .groupBy("month", "group_name")
        .agg(
            F.count("*").alias("fleet_size"),
            F.count("failures").alias("failing_equipment"),
            F.zeroifnull(F.sum("failures")).alias("failures"),
        )
        .withColumn("failures_per_equipment", F.col("failures") / F.col("fleet_size"))
    )


def count_failures_between(
    events: DataFrame,
    records: DataFrame,
    pairs: DataFrame,
    bounds: Sequence[Column],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add each distinct event's equipment failure counts in the intervals between `bounds`.

    Intervals are [start, end). Counts are differences of the equipment's running total at each
    bound, so records are never joined to events, however many events an equipment has.
    """
    events = materialize(events)
    equipment_lookup = Lookup(
        pairs.join(events, "equipment_id", "left_semi"), "sensor_id"
    )
    failures = materialize(
        equipment_lookup.join_to(
            records.filter(has_time()).select("sensor_id", "created_at_dt")
        )
        .groupBy("equipment_id", F.col("created_at_dt").alias("at"))
        .agg(F.count("*").alias("failures"))
    )
    event_bounds = events.select(
        "*", F.posexplode(F.array(*bounds)).alias("edge", "at")
    )
    running_totals = prefix_scan(
        event_bounds.withColumn("failures", F.lit(0)).unionByName(
            failures, allowMissingColumns=True
        ),
        ["equipment_id"],
        ["at", "failures"],
        {"earlier": running_sum("failures")},
        block=time_bucket("at", HOUR),
    )
    bound_totals = (
        F.max(F.when(F.col("edge") == n, F.col("earlier"))) for n in range(len(bounds))
    )
    intervals = zip(output_cols, pairwise(bound_totals), strict=True)
    return (
        running_totals.filter("edge IS NOT NULL")
        .groupBy(events.columns)
        .agg(*((end - start).alias(name) for name, (start, end) in intervals))
    )


def move_impact(
    records: DataFrame,
    pairs: DataFrame,
    dimension: DataFrame,
    period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count an equipment's failures in the `period` before and after each group change."""
    moved_at = F.col("moved_at")
    output_cols = ["failures_before", "failures_after"]
    bounds = [moved_at - period, moved_at, moved_at + period]
    return count_failures_between(
        find_group_changes(dimension), records, pairs, bounds, output_cols
    )


def repair_impact(
    repairs: DataFrame,
    records: DataFrame,
    pairs: DataFrame,
    period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count failures during each completed repair and in the `period` before and after it."""
    start = F.col("started_at")
    end = F.col("ended_at")
    completed = repairs.filter(F.isnotnull("equipment_id") & (start <= end))
    output_cols = ["failures_before", "failures_during", "failures_after"]
    bounds = [start - period, start, end, end + period]
    counts = count_failures_between(completed, records, pairs, bounds, output_cols)
    return counts.withColumn(
        "after_ratio", F.try_divide("failures_after", "failures_before")
    )


def repeat_repairs(
    repairs: DataFrame, repeat_window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute each part's repeat repair rate and mean days between repairs on the same equipment."""
    keys = ["equipment_id", "part"]
    start = F.col("started_at")
    next_start = F.col("next_at")
    normalized_part = F.nullif(F.lower(F.trim("part")), F.lit(""))
    deduplicated = (
        repairs.withColumn("part", normalized_part)
        .select(*keys, start)
        .dropna()
        .distinct()
    )
    repeat_count = F.count_if(next_start <= start + repeat_window)
    days_to_next = (
        seconds_between(start, next_start) / timedelta(days=1).total_seconds()
    )
    return (
        prefix_scan(
            deduplicated,
            keys,
            ["started_at"],
            {"next_at": running_min(start)},
            reverse=True,
        )
        .groupBy("part")
        .agg(
            F.count_if(next_start.isNull()).alias("equipment"),
            F.count("*").alias("repairs"),
            repeat_count.alias("repeated_soon"),
            (repeat_count / F.count("*")).alias("repeat_share"),
            F.avg(days_to_next).alias("avg_days_to_next"),
        )
    )


def equipment_failure_totals(mart: DataFrame) -> DataFrame:
    """Sum the mart's failures by equipment id, name and group."""
    return mart.groupBy(*OWNER_COLUMNS).agg(F.sum("count").alias("failures"))


def diff_equipment_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `equipment_failure_totals` that differ between two marts; missing totals are 0."""
    old = before.withColumnRenamed("failures", "failures_before")
    new = after.withColumnRenamed("failures", "failures_after")
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*OWNER_COLUMNS)
        .agg(
            *(
                F.zeroifnull(F.sum(n)).alias(n)
                for n in ("failures_before", "failures_after")
            )
        )
        .filter("failures_before != failures_after")
    )
