"""Point-in-time marts, using the names, groups and sensor lists in effect at each failure.

Records are aggregated per sensor and day, then joined to a small array of the dimension versions
that overlap that month. Records are re-read at exact timestamp grain only when a version of the
sensor's own equipment starts or ends between the day's first and last record.

Equipment with more than `history_limit` versions in one month has its history flattened into a
timeline and matched with an as-of join instead, which caps the versions compared per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.functions.clock import day_of, to_epoch_micros, month_of
from faultmart.operators.attribution import (
    attribute_to_owners,
    deduplicate_pairs,
    resolve_sensor_owners,
)
from faultmart.operators.histories import VERSION_ORDER
from faultmart.operators.joins import Lookup, split_by_size
from faultmart.operators.mart import (
    MART_KEY,
    sum_totals,
    record_aggregates,
    aggregate_by_sensor,
    with_means,
)
from faultmart.operators.ordered import as_of_join
from faultmart.operators.scd2 import ATTRIBUTES
from faultmart.schemas import MART
from faultmart.sources.scratch import materialize

# 2^59 microseconds are more than ten thousand years.
_SEGMENT_TREE_LEVELS = 59


def build_failure_mart_by_assignment(
    records: DataFrame, sensor_lists: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build the mart with current names, using the latest sensor list on or before each day."""
    run_dates = sensor_lists.select(F.collect_set("run_date")).scalar()
    effective_run_date = F.array_max(
        F.filter("dates", lambda date: date <= F.col("created_at_dt"))
    )
    daily_totals = (
        with_means(aggregate_by_sensor(records, day_of("created_at_dt")))
        .withColumn("dates", run_dates)
        .withColumn("run_date", effective_run_date)
    )
    run_keys = ["run_date"]
    owners = resolve_sensor_owners(
        deduplicate_pairs(sensor_lists, run_keys), dimension, run_keys
    )
    return schemas.conform(attribute_to_owners(daily_totals, owners, run_keys), MART)


def build_failure_mart_as_of(
    records: DataFrame, pairs: DataFrame, dimension: DataFrame, history_limit: int = 128
) -> DataFrame:
    """Build the mart by the `equipment_sk` of the version valid at each record's time, if any."""
    attributed = aggregate_by_version(
        records, pairs, dimension, history_limit
    ).withColumns(
        {
            "equipment_sk": F.col("version.equipment_sk"),
            "equipment_id": F.when(F.isnotnull("version"), F.col("equipment_id")),
            "equipment_name": F.col("version.name"),
            "group_name": F.col("version.group_name"),
            "created_at_dt": day_of("created_at_dt"),
        }
    )
    totals = sum_totals(attributed, ["equipment_sk", *MART_KEY])
    return with_means(totals).select("equipment_sk", *MART.names)


def aggregate_by_version(
    records: DataFrame, pairs: DataFrame, dimension: DataFrame, history_limit: int
) -> DataFrame:
    """Return totals with their `version`, per day or, if it changes mid-day, per timestamp."""
    ts = F.col("created_at_dt")
    day = day_of("created_at_dt").alias("day")
    daily = records.groupBy("sensor_id", "log_level", day).agg(
        F.min(ts).alias("created_at_dt"),
        F.max(ts).alias("last_at"),
        *record_aggregates(),
    )
    months = records.select(month_of("created_at_dt")).distinct().dropna()
    months = F.lit([month for (month,) in months.collect()]).cast("array<date>")
    version_counts = (
        _explode_by_month(dimension, months).groupBy("equipment_id", "month").count()
    )
    max_counts = version_counts.groupBy("equipment_id").agg(
        F.max("count").alias("count")
    )
    within_limit, over_limit = split_by_size(
        dimension, max_counts, "equipment_id", history_limit
    )
    version_lookup = Lookup(
        _explode_by_month(within_limit, months)
        .groupBy("equipment_id", "month")
        .agg(F.collect_list(_version_struct()).alias("candidates")),
        "equipment_id",
        "month",
    )
    timeline = (
        None if over_limit is None else materialize(_build_version_timeline(over_limit))
    )

    def with_version(
        totals: DataFrame, skew_reference: DataFrame | None = None
    ) -> DataFrame:
        with_month = totals.withColumn("month", month_of("created_at_dt"))
        joined = version_lookup.join_to(with_month, "left", skew_reference)
        bounds = F.concat("candidates.valid_from", "candidates.valid_to")
        is_split = F.exists(
            bounds, lambda bound: (ts < bound) & (bound <= F.col("last_at"))
        )
        if timeline is not None:
            joined = as_of_join(
                joined, timeline, "equipment_id", "created_at_dt", "latest"
            )
            is_split = F.coalesce(is_split, ts < F.col("last_at"))
        versions = (
            "candidates"
            if timeline is None
            else F.coalesce("candidates", "latest.candidates")
        )
        valid_versions = F.filter(
            versions, lambda v: (v["valid_from"] <= ts) & (ts < v["valid_to"])
        )
        return joined.select(
            *totals.columns,
            F.array_max(valid_versions).alias("version"),
            is_split.eqNullSafe(True).alias("is_split"),
        )

    sensor_months = pairs.withColumn("month", F.explode(months))
    day_totals = materialize(
        with_version(daily.join(pairs, "sensor_id", "left"), sensor_months)
    )
    keys = ["sensor_id", "day", F.col("log_level").alias("level"), "equipment_id"]
    split_lookup = Lookup(
        day_totals.filter("is_split").select(keys), "sensor_id", "day"
    )
    # There is at most one row per calendar day, so the days can be broadcast.
    split_days = F.broadcast(split_lookup.rows.select("day").distinct())
    split_day_records = records.select("*", day).join(split_days, "day")
    timestamp_totals = (
        split_lookup.join_to(split_day_records)
        .filter("log_level <=> level")
        .groupBy(
            "sensor_id", "log_level", "equipment_id", "day", ts, ts.alias("last_at")
        )
        .agg(*record_aggregates())
    )
    return day_totals.filter("NOT is_split").unionByName(with_version(timestamp_totals))


def _version_struct() -> Column:
    """Build a sortable version struct; the maximum takes precedence when versions overlap."""
    return F.struct(*VERSION_ORDER, "valid_to", *ATTRIBUTES)


def _explode_by_month(dimension: DataFrame, months: Column) -> DataFrame:
    """Explode each version into one row per month in `months` that it overlaps."""
    first_month = month_of("valid_from")
    last_month = month_of("valid_to")
    overlapping_months = F.filter(
        months, lambda month: month.between(first_month, last_month)
    )
    return dimension.withColumn("month", F.explode(overlapping_months))


def _build_version_timeline(dimension: DataFrame) -> DataFrame:
    """Build a timeline of version boundaries, each with the version valid from then on, if any.

    A segment tree avoids comparing overlapping versions pairwise. Each version is indexed by the
    aligned spans of 2^level microseconds that make up its interval, and each timestamp looks up the
    one span per level that contains it.
    """
    span_keys = ["equipment_id", "level", "span"]
    levels = F.explode(F.sequence(F.lit(0), F.lit(_SEGMENT_TREE_LEVELS - 1)))
    segment_tree = (
        dimension.withColumns(
            {
                "opens": to_epoch_micros("valid_from"),
                "closes": to_epoch_micros("valid_to"),
            }
        )
        .withColumn("level", levels)
        .withColumn("first", F.expr("-shiftright(-opens, level)"))
        .withColumn("last", F.expr("shiftright(closes, level) - 1"))
        .filter("first <= last")
        .withColumn("span", F.explode(F.array("first", "last")))
        # If a span's sibling is also inside the interval, the parent level covers both.
        .filter("span ^ 1 NOT BETWEEN first AND last")
        .groupBy(span_keys)
        .agg(F.max(_version_struct()).alias("version"))
    )
    bounds = F.explode(F.array("valid_from", "valid_to")).alias("created_at_dt")
    probes = (
        dimension.select("equipment_id", bounds)
        .distinct()
        .withColumn("micros", to_epoch_micros("created_at_dt"))
        .withColumn("level", levels)
        .withColumn("span", F.expr("shiftright(micros, level)"))
    )
    return (
        Lookup(segment_tree, *span_keys)
        .join_to(probes)
        .groupBy("equipment_id", "created_at_dt")
        .agg(F.array(F.max("version")).alias("candidates"))
    )
