"""Sessionize errors by event time into sensor episodes and equipment incidents, and measure gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import HOUR, month_of, seconds_between
from faultmart.functions.records import has_sensor, is_error, is_valid_reading
from faultmart.operators.attribution import join_to_equipment
from faultmart.operators.sessions import merge_spans, span_bounds, build_sensor_spans
from faultmart.schemas import TIMESTAMP

EPISODE_GAP = timedelta(minutes=10)
INCIDENT_GAP = timedelta(minutes=30)


def sensor_episodes(records: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each sensor's errors, with peak temperature and absolute vibration per episode."""
    spans = build_sensor_spans(
        records.filter(is_error() & has_sensor()),
        gap,
        F.count("*").alias("errors"),
        F.max(F.when(is_valid_reading("temperature"), F.col("temperature"))).alias(
            "peak_temperature"
        ),
        F.max(F.when(is_valid_reading("vibration"), F.abs("vibration"))).alias(
            "peak_vibration"
        ),
    )
    peaks = (F.max(name).alias(name) for name in ("peak_temperature", "peak_vibration"))
    return merge_spans(spans, "sensor_id", gap, F.sum("errors").alias("errors"), *peaks)


def _incident_measures() -> list[Column]:
    first_sensor = F.min_by("first_sensor", F.struct("started_at", "first_sensor"))
    return [F.sum("errors").alias("errors"), first_sensor.alias("first_sensor")]


def build_partial_incidents(
    records: DataFrame, pairs: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Pre-aggregate errors across an equipment's sensors into spans, each within one incident."""
    spans = build_sensor_spans(
        records.filter(is_error()), gap, F.count("*").alias("errors")
    )
    return (
        join_to_equipment(spans, pairs)
        .withColumnRenamed("sensor_id", "first_sensor")
        .groupBy("equipment_id", "slot")
        .agg(*span_bounds(), *_incident_measures())
        .drop("slot")
    )


def merge_incidents(
    partial_incidents: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Merge `build_partial_incidents` output and any existing incidents into complete incidents."""
    return merge_spans(partial_incidents, "equipment_id", gap, *_incident_measures())


def monthly_availability(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each equipment's monthly availability, from its first incident to its last.

    Availability is the fraction of the month outside incidents. An incident lasts from its first
    error to its last and counts in every month it overlaps.
    """

    def month_index(column: str) -> Column:
        return F.year(column) * 12 + F.month(column)

    def explode_months(start_col: str, end_index: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.zeroifnull(end_index - month_index(start_col)))
        return F.explode(
            F.transform(offsets, lambda n: F.add_months(month_of(start_col), n))
        )

    month_start, month_end = (
        F.add_months("month", offset).cast(TIMESTAMP) for offset in (0, 1)
    )
    downtime = F.sum(
        seconds_between(
            F.greatest("started_at", month_start), F.least("ended_at", month_end)
        )
    )
    incident_months = (
        merge_incidents(build_partial_incidents(records, pairs))
        .withColumn("month", explode_months("started_at", month_index("ended_at")))
        .groupBy("equipment_id", "month")
        .agg(F.count("*").alias("incidents"), downtime.alias("seconds"))
        .withColumnRenamed("month", "own")
    )
    next_incident_month = F.lead("own").over(
        Window.partitionBy("equipment_id").orderBy("own")
    )
    incident_count, incident_seconds = (
        F.when(F.col("month") == F.col("own"), F.col(name)).otherwise(0)
        for name in ("incidents", "seconds")
    )
    return (
        incident_months.withColumn("following", next_incident_month)
        .withColumn("month", explode_months("own", month_index("following") - 1))
        .select(
            "equipment_id",
            "month",
            incident_count.alias("incidents"),
            (incident_seconds / HOUR.total_seconds()).alias("incident_hours"),
            (1 - incident_seconds / seconds_between(month_start, month_end)).alias(
                "availability"
            ),
        )
    )


def incident_gaps(
    records: DataFrame, pairs: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Return one row per incident, with the `hours` since its equipment's previous one, if any."""
    previous_end = F.lag("ended_at").over(
        Window.partitionBy("equipment_id").orderBy("started_at")
    )
    seconds_since_previous = seconds_between(previous_end, F.col("started_at"))
    return (
        build_partial_incidents(records, pairs, gap)
        .withColumn("pause", seconds_since_previous)
        .filter(F.isnull("pause") | (F.col("pause") > gap.total_seconds()))
        .select("equipment_id", (F.col("pause") / HOUR.total_seconds()).alias("hours"))
    )


def time_between_failures(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each equipment's incident count and mean, median and max hours between incidents."""
    return (
        incident_gaps(records, pairs)
        .groupBy("equipment_id")
        .agg(
            F.count("*").alias("incidents"),
            F.avg("hours").alias("mean_hours"),
            F.median("hours").alias("median_hours"),
            F.max("hours").alias("longest_hours"),
        )
    )
