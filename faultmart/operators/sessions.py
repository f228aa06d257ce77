"""Sessionization: group consecutive records that are at most a given gap apart.

Records in the same gap-sized time bucket always share a session, so they are pre-aggregated.
Each key then has at most one row per bucket, so the window partition used to merge them is bounded
by the time range rather than by the key's record count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import time_bucket


def span_bounds() -> list[Column]:
    """Return aggregate expressions for the earliest start and latest end of a group of spans."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def build_sensor_spans(
    records: DataFrame, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Compute `started_at`, `ended_at` and the aggregates per sensor and time bucket (`slot`)."""
    return records.groupBy(
        "sensor_id", time_bucket("created_at_dt", gap).alias("slot")
    ).agg(
        F.min("created_at_dt").alias("started_at"),
        F.max("created_at_dt").alias("ended_at"),
        *aggregates,
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart."""
    window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_after_pause", F.col("started_at") - max_previous_end > gap)
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(key, "_session")
        .agg(*span_bounds(), *aggregates)
        .drop("_session")
    )
