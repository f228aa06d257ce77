"""The failure mart: counts and mean readings per equipment, sensor, level and day.

Means are not additive, so intermediate steps use totals: the record count, plus each measure's sum
and reading count. `with_means` derives the mart's measures from these totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.functions.clock import day_of
from faultmart.functions.records import in_years, mean_reading
from faultmart.operators.attribution import (
    OWNER_COLUMNS,
    attribute_to_owners,
    resolve_sensor_owners,
)
from faultmart.schemas import COUNT, MART, MEASURES, READING_SUM

MART_KEY = (*OWNER_COLUMNS, "sensor_id", "log_level", "created_at_dt")
READING_TOTALS = schemas.table(
    temperature_sum=READING_SUM,
    temperature_readings=COUNT,
    vibration_sum=READING_SUM,
    vibration_readings=COUNT,
)


def record_aggregates() -> list[Column]:
    """Return aggregate expressions for the record count and each measure's sum and count."""
    return [
        F.count("sensor_id").alias("count"),
        *(F.sum(name).alias(f"{name}_sum") for name in MEASURES),
        *(F.count(name).alias(f"{name}_readings") for name in MEASURES),
    ]


def aggregate_by_sensor(records: DataFrame, period: Column) -> DataFrame:
    """Aggregate records by sensor, log level and `period`, which is aliased to `created_at_dt`."""
    grouped = records.groupBy("sensor_id", "log_level", period.alias("created_at_dt"))
    return grouped.agg(*record_aggregates())


def aggregate_by_mart_key(records: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute totals per mart key. Records are shuffled once, after map-side aggregation."""
    attributed_df = attribute_to_owners(
        aggregate_by_sensor(records, day_of("created_at_dt")), owners
    )
    weighted_totals = (
        (F.col(field.name) * F.col("matches")).cast(field.dataType).alias(field.name)
        for field in READING_TOTALS
    )
    return attributed_df.select(*MART_KEY, "count", *weighted_totals)


def sum_totals(totals: DataFrame, keys: Sequence[str] = MART_KEY) -> DataFrame:
    """Sum totals by `keys`, treating null as a regular key value."""
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in READING_TOTALS
    )
    return totals.groupBy(*keys).agg(F.sum("count").alias("count"), *sums)


def with_means(totals: DataFrame) -> DataFrame:
    """Add the mean of each measure and cast `count` to int."""
    means = {
        f"avg_{name}": mean_reading(F.col(f"{name}_sum"), F.col(f"{name}_readings"))
        for name in MEASURES
    }
    return totals.withColumns({"count": F.col("count").cast("int")} | means)


def build_failure_mart(
    records: DataFrame,
    pairs: DataFrame,
    dimension: DataFrame,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build the mart using current equipment names and groups, optionally filtered by event year.

    A record is counted once per distinct pair and current version matching its sensor. Unmatched
    records are counted under null equipment. `count` excludes null sensor IDs.
    """
    if years is not None:
        records = records.filter(in_years(years))
    return build_mart_from_totals(
        aggregate_by_sensor(records, day_of("created_at_dt")), pairs, dimension
    )


def build_mart_from_totals(
    daily_totals: DataFrame, pairs: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build the same mart as `build_failure_mart` from daily `aggregate_by_sensor` output."""
    return schemas.conform(
        attribute_to_owners(
            with_means(daily_totals), resolve_sensor_owners(pairs, dimension)
        ),
        MART,
    )


def count_failures(
    records: DataFrame, pairs: DataFrame, dimension: DataFrame, *by: Column | str
) -> DataFrame:
    """Return the mart's `count` per owner, sensor and `by`, for reports without a daily grain."""
    counts_df = records.groupBy("sensor_id", *by).agg(
        F.count("sensor_id").alias("count")
    )
    return attribute_to_owners(counts_df, resolve_sensor_owners(pairs, dimension)).drop(
        "matches"
    )


def restate_mart(
    mart: DataFrame, old_owners: DataFrame, new_owners: DataFrame
) -> DataFrame:
    """Restate the mart using `new_owners`, without rereading the source records.

    All owners of a sensor have the same dates and means, so one owner's rows are enough to recover
    the sensor's daily aggregates.
    """
    source_owners = old_owners.groupBy("sensor_id").agg(
        F.min(F.struct(F.struct(*OWNER_COLUMNS).alias("owner"), "matches")).alias(
            "source"
        )
    )
    daily_df = (
        mart.join(source_owners, "sensor_id", "left")
        .filter(
            F.isnull("source")
            | F.struct(*OWNER_COLUMNS).eqNullSafe(F.col("source.owner"))
        )
        .withColumn("count", F.expr("count DIV coalesce(source.matches, 1)"))
        .drop(*OWNER_COLUMNS)
    )
    return schemas.conform(attribute_to_owners(daily_df, new_owners), MART)
