"""Streaming tables for event-time error monitoring: bursts, incidents and preceding warnings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.analytics import escalation
from faultmart.analytics.incidents import build_partial_incidents, merge_incidents
from faultmart.functions.clock import HOUR, time_bucket, time_bucket_start
from faultmart.functions.records import has_sensor, is_error, is_warning
from faultmart.operators.joins import Lookup
from faultmart.operators.log_parser import parse_log
from faultmart.schemas import COUNT, TEXT
from faultmart.sources.partitioned import PartitionedTable
from faultmart.streaming.base import MergingTable

ALERT_STEP = timedelta(minutes=15)

# Windows of the same equipment that start in the same shift are aggregated together.
_SHIFT_DURATION = timedelta(hours=6)
_EQUIPMENT_SHIFT_KEY = ["equipment_id", "shift"]
# Number of steps between the first and last 15-minute bucket of a window.
_WINDOW_OVERLAP_STEPS = HOUR // ALERT_STEP - 1
_ERROR_COUNTS_SCHEMA = schemas.table(
    equipment_id=TEXT, sensor_id=TEXT, quarter=COUNT, errors=COUNT, partition=TEXT
)


class BurstAlerts(MergingTable):
    """One-hour windows, sliding every 15 minutes, in which equipment logs `min_errors` or more.

    Consumes raw log lines. Each batch stores error counts per equipment, sensor and 15-minute
    bucket. Affected windows are then recomputed across all batches, so a late line can raise or
    update an alert for a past window. `historical_lines_df` is used to detect skewed sensor keys
    when `pairs_df` is too large to broadcast.
    """

    name = "burst_alerts"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pairs_df: DataFrame,
        historical_lines_df: DataFrame,
        min_errors: int = 20,
    ):
        super().__init__(spark, root)
        self._carriers = Lookup(
            pairs_df.filter("equipment_id IS NOT NULL"), "sensor_id"
        )
        self._skewed_like = parse_log(historical_lines_df)
        self._min_errors = min_errors
        self._counts = PartitionedTable(
            spark, f"{self.path}/counts", _ERROR_COUNTS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quarter_hour = time_bucket("created_at_dt", ALERT_STEP).alias("quarter")
        errors_df = (
            parse_log(stream_df).filter(is_error()).select("sensor_id", quarter_hour)
        )
        return self._carriers.join_to(errors_df, skewed_like=self._skewed_like)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        partition = str(batch_id)
        counts_df = batch_df.groupBy("equipment_id", "sensor_id", "quarter").agg(
            F.count("*").alias("errors"), F.lit(partition).alias("partition")
        )
        # A batch replayed after a restart overwrites its own partition, avoiding double counting.
        self._counts.replace(counts_df, [partition])
        new_counts_df = self._counts.read([partition])
        min_bucket, max_bucket = new_counts_df.select(
            F.min("quarter") - _WINDOW_OVERLAP_STEPS,
            F.max("quarter") + _WINDOW_OVERLAP_STEPS,
        ).first()
        in_range_df = self._counts.read().filter(
            F.col("quarter").between(min_bucket, max_bucket)
        )
        affected_df = _explode_by_shift(in_range_df).join(
            _explode_by_shift(new_counts_df), _EQUIPMENT_SHIFT_KEY, "left_semi"
        )
        return _find_changed_bursts(
            affected_df, F.col("partition") == partition, self._min_errors
        )


def _shift_index(quarter_hour: Column) -> Column:
    return F.floor(quarter_hour / (_SHIFT_DURATION // ALERT_STEP))


def _explode_by_shift(counts_df: DataFrame) -> DataFrame:
    """Emit each row once per `shift` in which a window containing it starts."""
    shifts = F.sequence(
        _shift_index(F.col("quarter") - _WINDOW_OVERLAP_STEPS),
        _shift_index(F.col("quarter")),
    )
    return counts_df.withColumn("shift", F.explode(shifts))


def _find_changed_bursts(
    counts_df: DataFrame, is_new: Column, min_errors: int
) -> DataFrame:
    """Find windows with a new row and at least `min_errors` in `_explode_by_shift` output."""
    shift_errors = F.sum("errors").over(Window.partitionBy(_EQUIPMENT_SHIFT_KEY))
    start_buckets = F.sequence(
        F.col("quarter") - _WINDOW_OVERLAP_STEPS, F.col("quarter")
    )
    window_start = time_bucket_start(F.col("start"), ALERT_STEP)
    return (
        # No window has more errors than its shift, so drop shifts below the threshold first.
        counts_df.withColumn("in_shift", shift_errors)
        .filter(F.col("in_shift") >= min_errors)
        .withColumn("start", F.explode(start_buckets))
        .filter(_shift_index(F.col("start")) == F.col("shift"))
        .groupBy(*_EQUIPMENT_SHIFT_KEY, "start")
        .agg(
            F.sum("errors").alias("errors"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.bool_or(is_new).alias("has_changed"),
        )
        .filter(F.col("has_changed") & (F.col("errors") >= min_errors))
        .withColumns({"window_start": window_start, "window_end": window_start + HOUR})
    )


class Incidents(MergingTable):
    """Incidents per equipment, built from parsed records. Late records can extend or merge them."""

    name = "incidents"

    def __init__(self, spark: SparkSession, root: str, pairs_df: DataFrame):
        super().__init__(spark, root)
        self._pairs = pairs_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_error()).select(
            "sensor_id", "log_level", "created_at_dt"
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return merge_incidents(build_partial_incidents(batch_df, self._pairs))


class ErrorsWithWarnings(MergingTable):
    """Errors matched to their sensor's warnings in the prior 48 hours, regardless of arrival order.

    Consumes parsed records. For each sensor and day, the state store holds the distinct timestamps
    of that day's errors and of the warnings whose 48-hour window overlaps it. Days updated by a
    batch are rematched.
    """

    name = "warned_errors"
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        signals_df = stream_df.filter(
            has_sensor() & (is_error() | is_warning())
        ).withColumn("is_warning", is_warning())
        return (
            escalation.explode_signals_by_day(signals_df)
            .groupBy(escalation.SENSOR_DAY_KEY)
            .agg(
                F.collect_set(F.struct("created_at_dt", "is_warning")).alias("signals")
            )
            .filter(
                "array_max(signals.is_warning) AND NOT array_min(signals.is_warning)"
            )
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return escalation.find_errors_after_warnings(
            batch_df.select(*escalation.SENSOR_DAY_KEY, F.inline("signals"))
        )
