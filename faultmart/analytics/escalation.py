"""Warning escalation: errors that occur strictly after a warning and within `WARNING_HORIZON`.

Errors are never joined to warnings. Batch records, whose timestamps may have any precision, are
scanned in fixed-size blocks. Streaming state is keyed by sensor and day, with each warning
replicated to every day its horizon overlaps. Log timestamps have one-second precision, so even a
very noisy sensor has at most 86,400 distinct errors per day.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import day_numbers_between, seconds_between
from faultmart.functions.records import has_sensor, is_error, is_warning
from faultmart.operators.ordered import running_min, prefix_scan

WARNING_HORIZON = timedelta(hours=48)
SENSOR_DAY_KEY = ["sensor_id", "day"]


def extract_signals(records: DataFrame) -> DataFrame:
    """Return each sensor's distinct error and warning timestamps, with an `is_warning` flag."""
    return (
        records.filter(has_sensor() & (is_error() | is_warning()))
        .select("sensor_id", "created_at_dt", is_warning().alias("is_warning"))
        .distinct()
    )


def explode_signals_by_day(sensor_signals: DataFrame) -> DataFrame:
    """Add a `day` column, exploding each warning into one row per day its horizon overlaps."""
    event_time = F.col("created_at_dt")
    expires_at = F.when(F.col("is_warning"), event_time + WARNING_HORIZON).otherwise(
        event_time
    )
    return sensor_signals.withColumn(
        "day", F.explode(day_numbers_between(event_time, expires_at))
    )


def escalation_rates(records: DataFrame) -> DataFrame:
    """Compute each sensor's warning escalation rate and mean lead time to the next error."""
    event_time = F.col("created_at_dt")
    # Warnings sort after errors on ties, so a simultaneous error doesn't count as an escalation.
    order_by = ["created_at_dt", "is_warning"]
    aggregates = {
        "next_error_at": running_min(F.when(~F.col("is_warning"), event_time))
    }
    lead_seconds = seconds_between(event_time, F.col("next_error_at"))
    return (
        prefix_scan(
            extract_signals(records), ["sensor_id"], order_by, aggregates, reverse=True
        )
        .filter("is_warning")
        .withColumn(
            "lead",
            F.when(lead_seconds <= WARNING_HORIZON.total_seconds(), lead_seconds),
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("warnings"),
            F.count("lead").alias("escalated"),
            (F.count("lead") / F.count("*")).alias("escalation_rate"),
            F.avg("lead").alias("avg_lead_seconds"),
        )
    )


def find_errors_after_warnings(signals_by_day: DataFrame) -> DataFrame:
    """Return errors preceded by warnings, with the active warning count and latest warning time.

    Each warning increments a running count when it occurs and decrements it when it expires. Errors
    read the count before any update with the same timestamp is applied.
    """
    event_time = F.col("created_at_dt")
    delta = F.col("step")
    deltas = F.when(F.col("is_warning"), F.lit([1, -1])).otherwise(F.lit([0]))
    day_window = Window.partitionBy(SENSOR_DAY_KEY).orderBy("at", "is_warning")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggregates = {
        "warnings": F.sum(delta).over(running_window),
        "last_warning_at": F.max(F.when(delta > 0, event_time)).over(running_window),
    }
    return (
        signals_by_day.withColumn("step", F.explode(deltas))
        .withColumn(
            "at", F.when(delta < 0, event_time + WARNING_HORIZON).otherwise(event_time)
        )
        .withColumns(aggregates)
        .filter("NOT is_warning AND warnings > 0")
        .select("sensor_id", event_time.alias("error_at"), *aggregates)
    )
