"""Streaming jobs. Each maintains a table under `<root>/live` and returns its contents.

By default, a job streams the input files in place over several micro-batches and stops once it has
caught up. Later calls with the same root process only new data. To run a job continuously, pass
`feeds.follow` with an interval as its `feed`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultmart.operators.attribution import resolve_sensor_owners
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import resolve_storage_root
from faultmart.sources.scratch import materialize
from faultmart.streaming.dimension import LiveDimension
from faultmart.streaming.errors import BurstAlerts, Incidents, ErrorsWithWarnings
from faultmart.streaming.feeds import Feed, follow
from faultmart.streaming.logs import (
    LiveMart,
    LogLayers,
    SensorStatus,
    DeduplicatedLines,
)


def stream_log_to_silver(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    feed: Feed = partial(follow, trial_first=True),
) -> DataFrame:
    """Ingest, parse and validate log lines exactly once, and return the valid records.

    Streaming equivalent of `log_quarantine`. Every line is appended to bronze and to either silver
    or quarantine. A new stream stops after its first file and then resumes.
    """
    layers = LogLayers(spark, resolve_storage_root(spark, root))
    return feed(Inputs(spark, data_dir), "failure_log", layers).drop("etl_inserted")


def stream_failure_mart(
    spark: SparkSession, data_dir: str, root: str | None = None, feed: Feed = follow
) -> DataFrame:
    """Incrementally update the daily failure mart as log lines arrive.

    Dashboards don't have to wait for the next batch run. Late lines always update their event date,
    so the mart matches a full rebuild from all lines received so far.
    """
    inputs = Inputs(spark, data_dir)
    owners = materialize(resolve_sensor_owners(inputs.pairs, inputs.dimension))
    return feed(
        inputs,
        "failure_log",
        LiveMart(spark, resolve_storage_root(spark, root), owners),
    )


def stream_dimension_history(
    spark: SparkSession, data_dir: str, root: str | None = None, feed: Feed = follow
) -> DataFrame:
    """Build an SCD Type 2 dimension from snapshot rows that may arrive out of order.

    Unlike the batch merge, this skips no rows: a late row splits the version whose validity
    interval contains it. After every micro-batch, each id has one current version.
    """
    dimension = LiveDimension(spark, resolve_storage_root(spark, root))
    return feed(Inputs(spark, data_dir), "equipment", dimension)


def stream_drop_resent_lines(
    spark: SparkSession, data_dir: str, root: str | None = None, feed: Feed = follow
) -> DataFrame:
    """Deduplicate log lines that collectors repeat or resend.

    The deduplication key is the raw text. State never expires, since a duplicate can arrive at any
    time.
    """
    lines = DeduplicatedLines(spark, resolve_storage_root(spark, root))
    return feed(Inputs(spark, data_dir), "failure_log", lines)


def stream_sensor_status(
    spark: SparkSession, data_dir: str, root: str | None = None, feed: Feed = follow
) -> DataFrame:
    """Maintain a live table of each sensor's failure count and latest record.

    The table backs a status dashboard. A late record is counted but doesn't overwrite a newer
    one.
    """
    status = SensorStatus(spark, resolve_storage_root(spark, root))
    return feed(Inputs(spark, data_dir), "failure_log", status)


def stream_error_burst_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, feed: Feed = follow
) -> DataFrame:
    """Emit an alert when equipment logs 20 or more errors within a one-hour sliding window.

    The window slides every 15 minutes, and each alert reports its errors and the distinct sensors
    that logged them. Late lines can still create or update an alert.
    """
    inputs = Inputs(spark, data_dir)
    alerts = BurstAlerts(
        spark, resolve_storage_root(spark, root), inputs.pairs, inputs.lines
    )
    return feed(inputs, "failure_log", alerts)


def stream_equipment_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None, feed: Feed = follow
) -> DataFrame:
    """Sessionize incoming errors into incidents per equipment, across all of its sensors.

    A gap of more than 30 minutes ends an incident. A late record can extend an incident or merge
    two, in which case the superseded rows are removed.
    """
    inputs = Inputs(spark, data_dir)
    incidents = Incidents(
        spark, resolve_storage_root(spark, root), materialize(inputs.pairs)
    )
    return feed(inputs, "failure_history", incidents)


def stream_errors_after_warning(
    spark: SparkSession, data_dir: str, root: str | None = None, feed: Feed = follow
) -> DataFrame:
    """Match incoming errors to warnings from the same sensor in the preceding two days.

    The result shows which errors were preceded by warnings, by how many and how recently. It does
    not depend on whether the warning or the error arrives first.
    """
    matches = ErrorsWithWarnings(spark, resolve_storage_root(spark, root))
    return feed(Inputs(spark, data_dir), "failure_history", matches)
