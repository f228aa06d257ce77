"""Data quality jobs for deliveries and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart.analytics import quality, readings
from faultmart.analytics.templates import extract_line_templates
from faultmart.operators.log_parser import parse_log, rejected_lines
from faultmart.sources.inputs import Inputs


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, conflicting and duplicate keys in each delivered snapshot and sensor list.

    Run this before a merge to see what needs fixing in the source system. A conflict is a key with
    differing rows in the same delivery.
    """
    inputs = Inputs(spark, data_dir)

    def find_violations(table_name: str, source_df: DataFrame, *keys: str) -> DataFrame:
        violations = quality.find_key_violations(source_df, keys)
        return violations.select(F.lit(table_name).alias("source_table"), "*")

    sensor_list_violations = find_violations(
        "equipment_sensors", inputs.sensor_lists, "equipment_id", "sensor_id"
    )
    snapshot_violations = find_violations("equipment", inputs.snapshots, "equipment_id")
    return sensor_list_violations.unionByName(
        snapshot_violations, allowMissingColumns=True
    )


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each equipment has one current version and no gaps or overlaps in its history.

    Two current versions double-count an equipment's failures in the mart, and having none leaves
    them unattributed. Violations are counted by type for each equipment.
    """
    return quality.check_dimension_integrity(Inputs(spark, data_dir).dimension)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered lines with the mart, counting dropped, unattributed and fanned-out lines.

    Returns one row per delivery explaining why its mart total differs from its line count: some
    lines have no sensor ID, and lines from shared sensors are counted more than once.
    """
    inputs = Inputs(spark, data_dir)
    return quality.reconcile(
        parse_log(inputs.lines), inputs.sensor_lists, inputs.dimension
    )


def silver_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each stored run.

    Covers missing values, zero readings, unexpected log levels, future timestamps and duplicates.
    A run with outlying metrics indicates a bad delivery.
    """
    return quality.profile_partitions(Inputs(spark, data_dir).history)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each event month's completeness across deliveries to show when its reports are final.

    Returns one row per month and delivery, with the line count, the cumulative share of the month's
    lines and the arrival delay in days.
    """
    return quality.late_arrivals(parse_log(Inputs(spark, data_dir).lines))


def delivery_resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's duplicate lines, grouped by the delivery where they first appeared.

    This distinguishes a collector that duplicates lines within a delivery from one that resends old
    lines, and shows the lookback window needed for deduplication.
    """
    return quality.count_duplicate_lines(Inputs(spark, data_dir).lines)


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors whose clocks run ahead or were reset, which puts failures on the wrong dates.

    A record is `ahead` if its event time is after its load time, and `behind` if it is more than
    730 days earlier. `last_faulty_run` shows whether the fault persists.
    """
    return quality.detect_clock_skew(Inputs(spark, data_dir).history)


def sensor_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that are unmapped, shared, attached to unknown equipment, silent or in order.

    It shows where the sensor list needs work: failures of the first three kinds are attributed to
    no equipment or to several, and a silent sensor may be dead.
    """
    inputs = Inputs(spark, data_dir)
    return quality.sensor_coverage(inputs.history, inputs.pairs, inputs.dimension)


def err_readings_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's `err` frequency, and its means with `err` treated as null, not zero.

    Stored records don't distinguish `err` from a real zero, so this reads the raw lines. It shows
    how much the mart's means are biased towards zero.
    """
    return quality.summarize_err_readings(Inputs(spark, data_dir).lines)


def delivery_reading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each delivery's readings and the stored readings.

    Uses the population stability index (PSI) over the deciles of the stored readings. By
    convention, below 0.1 is stable and above 0.25 calls for new alarm thresholds and retraining.
    """
    inputs = Inputs(spark, data_dir)
    return readings.delivery_drift(parse_log(inputs.lines), inputs.history)


def unreadable_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log templates from rejected lines, with counts and examples, to guide parser fixes.

    Dates, numbers and rare tokens are replaced by placeholders. A template's first and last
    delivery dates show whether it is new or no longer occurs.
    """
    return extract_line_templates(rejected_lines(Inputs(spark, data_dir).lines))
