"""Jobs that analyze the patterns, timing and co-occurrence of sensor and equipment failures."""

from pyspark.sql import DataFrame, SparkSession

from faultmart.analytics import (
    cascades,
    cofailure,
    escalation,
    fleet,
    incidents,
    patterns,
)
from faultmart.sources.inputs import Inputs


def sensor_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's errors into episodes, with their start, end and peak readings.

    One fault produces many log lines, so episodes approximate the fault count better than lines do.
    A gap of more than ten minutes ends an episode.
    """
    return incidents.sensor_episodes(Inputs(spark, data_dir).history)


def equipment_time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each equipment's mean, median and maximum time between incidents.

    An incident is a sequence of errors from any of the equipment's sensors with no gap longer than
    30 minutes. Use the results to set inspection intervals.
    """
    inputs = Inputs(spark, data_dir)
    return incidents.time_between_failures(inputs.history, inputs.pairs)


def equipment_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each equipment's monthly incident hours and availability.

    Use this to rank equipment by downtime instead of log volume. Every month from its first
    incident to its last has a row, so averages include months without incidents.
    """
    inputs = Inputs(spark, data_dir)
    return incidents.monthly_availability(inputs.history, inputs.pairs)


def warning_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each sensor's warnings escalate to errors.

    This shows which sensors' warnings are actionable and how much lead time they give. A warning
    counts as escalated if an error follows within 48 hours.
    """
    return escalation.escalation_rates(Inputs(spark, data_dir).history)


def equipment_daily_failure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily failure series per equipment, with rolling totals and streaks.

    Days without failures are zero-filled because charts and rolling totals need them. The series
    runs from the equipment's first failure to its last.
    """
    inputs = Inputs(spark, data_dir)
    return patterns.daily_series(inputs.history, inputs.pairs)


def equipment_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily failure spikes relative to each equipment's previous four weeks.

    A spike has at least ten failures and is more than three standard deviations above that window's
    mean. Each equipment is compared with its own baseline, which requires four weeks of history.
    """
    inputs = Inputs(spark, data_dir)
    return patterns.detect_spikes(inputs.history, inputs.pairs)


def sensor_failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sensor a Pareto (ABC) class by cumulative share of failures.

    Class A accounts for the first 80% of failures and class B for the next 15%, which shows how few
    sensors need attention. Sensors with equal counts get the same class.
    """
    return patterns.sensor_pareto(Inputs(spark, data_dir).history)


def group_error_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's errors by weekday and hour, for planning shifts and maintenance windows.

    Every group with an error has rows for all 168 hours of the week, each with its share of the
    group's errors.
    """
    inputs = Inputs(spark, data_dir)
    return patterns.error_hour_profile(inputs.history, inputs.pairs, inputs.dimension)


def sensor_cofailure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor pairs on the same equipment that repeatedly fail in the same five-minute window.

    Sensors that share at least three error windows probably monitor the same part. `similarity` is
    the fraction of their error windows that they have in common.
    """
    inputs = Inputs(spark, data_dir)
    return cofailure.find_cofailing_pairs(inputs.history, inputs.pairs)


def cofailure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors that fail together, directly or transitively, for joint inspection.

    Clusters are the connected components of `sensor_cofailure_pairs`. A cluster can span multiple
    pieces of equipment through a shared sensor.
    """
    inputs = Inputs(spark, data_dir)
    return cofailure.cluster_sensors(inputs.history, inputs.pairs)


def linked_equipment_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equipment linked by shared or reassigned sensors, counting each failure once.

    Per-equipment totals are not additive, because a shared sensor counts towards each of its
    equipment. Per-set totals are additive.
    """
    inputs = Inputs(spark, data_dir)
    return cofailure.cluster_equipment(inputs.history, inputs.sensor_lists)


def cascade_origin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sensors by how often error cascades originate from them.

    A sensor leads another if it starts failing up to two minutes earlier on the same equipment and
    in the same hour. Scores propagate from followers to leaders, so a high score indicates a likely
    root cause.
    """
    inputs = Inputs(spark, data_dir)
    return cascades.rank_cascade_origins(inputs.history, inputs.pairs)


def repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equipment failures during each repair and in the 30 days before and after it.

    An `after_ratio` well below 1 indicates an effective repair. Repairs that are still open, end
    before they start or have no equipment ID are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return fleet.repair_impact(inputs.repairs, inputs.history, inputs.pairs)


def repeat_repairs_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's 30-day repeat repair rate and the time to the next repair.

    A high `repeat_share` indicates a part whose repairs don't last. Intervals are measured from
    start to start on the same equipment. Part names are trimmed and lowercased, entries are
    deduplicated, and those missing an equipment ID, part or start time are excluded.
    """
    return fleet.repeat_repairs(Inputs(spark, data_dir).repairs)
