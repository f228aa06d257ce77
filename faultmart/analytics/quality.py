"""Data quality checks for missing, duplicate, late or invalid data in deliveries and tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import day_of, timestamp_literal, month_of
from faultmart.functions.records import has_sensor, has_time, mean_reading
from faultmart.operators.attribution import deduplicate_pairs, resolve_sensor_owners
from faultmart.operators.histories import VERSION_ORDER
from faultmart.operators.log_parser import parse_log_flagging_errs
from faultmart.operators.ordered import running_max, prefix_scan
from faultmart.operators.scd2 import OPEN_VALID_TO
from faultmart.schemas import MEASURES, RECORD

KNOWN_LEVELS = ("ERROR", "WARNING")


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def find_key_violations(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find null keys and keys with conflicting or duplicate rows within each `run_date`."""
    violation_type = (
        F.when(reduce(or_, map(F.isnull, keys)), "null_key")
        .when(F.col("distinct_rows") > 1, "conflict")
        .when(F.col("row_count") > 1, "repeat")
    )
    return (
        deliveries.groupBy(deliveries.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("run_date", *keys)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .select(
            "run_date",
            *keys,
            violation_type.alias("problem"),
            "row_count",
            "distinct_rows",
        )
        .filter("problem IS NOT NULL")
    )


def check_dimension_integrity(dimension: DataFrame) -> DataFrame:
    """Count SCD2 integrity violations per equipment.

    `sound` is true when there are no violations and exactly one current version.
    """
    versions = dimension.select("equipment_id", *VERSION_ORDER, "valid_to", "current")
    versions = prefix_scan(
        versions, ["equipment_id"], VERSION_ORDER, {"reached": running_max("valid_to")}
    )
    violations = {
        "gaps": F.col("valid_from") > F.col("reached"),
        "overlaps": F.col("valid_from") < F.col("reached"),
        "empty_intervals": F.col("valid_to") <= F.col("valid_from"),
        "flag_mismatches": F.col("current")
        != (F.col("valid_to") == timestamp_literal(OPEN_VALID_TO)),
    }
    counts = versions.groupBy("equipment_id").agg(
        F.count("*").alias("versions"),
        F.count_if("current").alias("current_rows"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return counts.withColumn(
        "sound", (F.col("current_rows") == 1) & (F.greatest(*violations) == 0)
    )


def reconcile(
    records: DataFrame, sensor_lists: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Reconcile line counts per `run_date` with the mart built from that delivery's sensor list.

    `lines` equals `no_sensor + unattributed + attributed`. `surplus` is the overcount in
    `mart_failures` caused by join fan-out.
    """
    delivery_keys = ["run_date"]
    match_counts = (
        resolve_sensor_owners(
            deduplicate_pairs(sensor_lists, delivery_keys), dimension, delivery_keys
        )
        .groupBy("run_date", "sensor_id")
        .agg(F.sum("matches").alias("matches"), F.count("equipment_id").alias("owners"))
    )
    sensor_counts = (
        records.groupBy("run_date", "sensor_id")
        .agg(F.count("*").alias("lines"), F.count("sensor_id").alias("counted"))
        .join(match_counts, ["run_date", "sensor_id"], "left")
        .fillna({"matches": 1, "owners": 0})
    )
    return sensor_counts.groupBy("run_date").agg(
        F.sum("lines").alias("lines"),
        _sum_if(F.isnull("sensor_id"), "lines").alias("no_sensor"),
        _sum_if(F.col("owners") == 0, "counted").alias("unattributed"),
        _sum_if(F.col("owners") > 0, "counted").alias("attributed"),
        F.sum(F.col("counted") * F.col("matches")).alias("mart_failures"),
        F.sum(F.col("counted") * (F.col("matches") - 1)).alias("surplus"),
    )


def deduplicate_records(history: DataFrame) -> DataFrame:
    """Deduplicate on all five record fields, keeping the earliest load and counting `copies`."""
    first_load = F.min(F.struct("etl_inserted", "partition")).alias("first")
    deduplicated = history.groupBy(RECORD.names).agg(
        first_load, F.count("*").alias("copies")
    )
    return deduplicated.select(*RECORD.names, "first.*", "copies")


def profile_partitions(history: DataFrame) -> DataFrame:
    """Count records, distinct sensors and data quality violations per stored partition."""
    violations = {
        "null_times": F.isnull("created_at_dt"),
        "odd_levels": F.isnull("log_level") | ~F.col("log_level").isin(*KNOWN_LEVELS),
        "missing_sensors": F.isnull("sensor_id") | ~has_sensor(),
        "null_readings": F.isnull("temperature") | F.isnull("vibration"),
        "zero_readings": (F.col("temperature") == 0) | (F.col("vibration") == 0),
    }
    distinct_records = history.groupBy("partition", *RECORD.names).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("created_at_dt") > F.col("etl_inserted")).alias(
            "future_times"
        ),
    )
    profile = distinct_records.groupBy("partition").agg(
        F.sum("copies").alias("records"),
        F.sum("future_times").alias("future_times"),
        F.count_distinct(F.when(has_sensor(), F.col("sensor_id"))).alias("sensors"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        *(
            _sum_if(condition, "copies").alias(name)
            for name, condition in violations.items()
        ),
    )
    return profile.select(
        "partition",
        "records",
        "null_times",
        "future_times",
        "odd_levels",
        "missing_sensors",
        "sensors",
        "null_readings",
        "zero_readings",
        "repeats",
    )


def summarize_err_readings(lines: DataFrame) -> DataFrame:
    """Count `err` readings in each sensor's raw lines and average its numeric readings."""
    return (
        parse_log_flagging_errs(lines)
        .filter(has_sensor())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(f"{measure}_is_err").alias(f"{measure}_errs")
                for measure in MEASURES
            ),
            *(
                mean_reading(F.sum(measure), F.count(measure)).alias(f"avg_{measure}")
                for measure in MEASURES
            ),
        )
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Compute cumulative completeness and arrival lag in days per event month and delivery."""
    lag_days = F.datediff("run_date", "day")
    month_window = Window.partitionBy("event_month")
    return (
        records.groupBy("run_date", day_of("created_at_dt").alias("day"))
        .agg(F.count("*").alias("lines"))
        .groupBy(month_of("day").alias("event_month"), "run_date")
        .agg(
            F.sum("lines").alias("lines"),
            (F.sum(lag_days * F.col("lines")) / F.sum("lines")).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
        .filter("max_lag_days IS NOT NULL")
        .withColumn(
            "lines_so_far", F.sum("lines").over(month_window.orderBy("run_date"))
        )
        .select(
            "event_month",
            "run_date",
            "lines",
            "lines_so_far",
            (F.col("lines_so_far") / F.sum("lines").over(month_window)).alias(
                "share_so_far"
            ),
            "avg_lag_days",
            "max_lag_days",
        )
    )


def count_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Count duplicate lines by `run_date` and the `first_run_date` on which their text was seen.

    Equal dates mean that a collector duplicated lines within a single delivery.
    """
    # Compare lines by digest so that shuffle size doesn't depend on line length.
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    is_first_run = F.col("run_date") == F.col("first_run_date")
    return (
        lines.groupBy(digest, "run_date")
        .count()
        .withColumn(
            "first_run_date", F.min("run_date").over(Window.partitionBy("digest"))
        )
        .withColumn("surplus", F.col("count") - is_first_run.cast("int"))
        .filter("surplus > 0")
        .groupBy("run_date", "first_run_date")
        .agg(
            F.sum("surplus").alias("surplus_lines"),
            F.count("*").alias("different_lines"),
        )
    )


def detect_clock_skew(history: DataFrame, max_delay_days: int = 730) -> DataFrame:
    """Find sensors with event times after the load time, or too old to be late arrivals."""
    is_ahead = F.col("created_at_dt") > F.col("etl_inserted")
    delay_days = F.datediff(day_of("etl_inserted"), day_of("created_at_dt"))
    is_behind = delay_days > max_delay_days
    return (
        history.filter(has_sensor() & has_time())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_ahead).alias("ahead"),
            F.count_if(is_behind).alias("behind"),
            F.max(F.when(is_ahead, -delay_days)).alias("max_days_ahead"),
            F.max(F.when(is_ahead | is_behind, F.col("partition"))).alias(
                "last_faulty_run"
            ),
        )
        .filter("ahead + behind > 0")
    )


def sensor_coverage(
    records: DataFrame, sensor_mapping: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Every logging or listed sensor: unmapped, shared, on unknown equipment, silent or ok."""
    current_equipment = (
        dimension.filter("current").select("equipment_id", "current").distinct()
    )
    equipment_counts = (
        sensor_mapping.join(current_equipment, "equipment_id", "left")
        .groupBy("sensor_id")
        .agg(
            F.count("equipment_id").alias("equipment_count"),
            F.count("current").alias("known_equipment"),
        )
    )
    failure_counts = (
        records.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id")
        .agg(F.count("*").alias("failures"))
    )
    status = (
        F.when(F.col("equipment_count") == 0, "unmapped")
        .when(F.col("equipment_count") > 1, "shared")
        .when(F.col("known_equipment") == 0, "unknown_equipment")
        .when(F.col("failures") == 0, "silent")
        .otherwise("ok")
    )
    return (
        failure_counts.join(equipment_counts, "sensor_id", "full")
        .fillna(0)
        .withColumn("status", status)
    )
