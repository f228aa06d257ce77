"""Alarm limits from exact percentiles, and outlier detection for sensor readings.

Most sensors and equipment have few enough records to sort their readings in an array, which takes
one shuffle. Skewed keys with more than `sort_limit` records use histograms instead, which take
several shuffles but never collect a key's readings in one task. Both paths give the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.analytics.readings import unpivot_readings
from faultmart.functions.records import has_sensor, is_valid_reading
from faultmart.operators.attribution import join_to_equipment
from faultmart.operators.joins import Lookup, split_by_size
from faultmart.operators.ranking import (
    exact_percentiles,
    build_histogram,
    percentile_of_sorted,
)
from faultmart.schemas import MEASURES, READING
from faultmart.sources.scratch import materialize

SORT_LIMIT = 100_000
PERCENTILES = {"p05": 5, "p50": 50, "p95": 95, "p99": 99}


def _sorted_readings(records: DataFrame, key: str) -> DataFrame:
    """Count and sort valid readings into `ascending` per key and measure, dropping empty groups."""
    arrays = (
        F.sort_array(F.collect_list(F.when(is_valid_reading(name), F.col(name)))).alias(
            name
        )
        for name in MEASURES
    )
    return (
        records.groupBy(key)
        .agg(*arrays)
        .unpivot(key, None, "measure", "ascending")
        .withColumn("readings", F.size("ascending").cast("long"))
        .filter("readings > 0")
    )


def equipment_percentiles(
    records: DataFrame, pairs: DataFrame, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Compute exact `PERCENTILES` per equipment and measure, without interpolation."""
    equipment_lookup = Lookup(pairs.filter("equipment_id IS NOT NULL"), "sensor_id")
    record_counts = (
        join_to_equipment(records.groupBy("sensor_id").count(), equipment_lookup.rows)
        .groupBy("equipment_id")
        .agg(F.sum("count").alias("count"))
    )
    equipment_readings = equipment_lookup.join_to(
        records.select("sensor_id", *MEASURES)
    )
    regular, skewed = split_by_size(
        equipment_readings, record_counts, "equipment_id", sort_limit
    )

    keys = ["equipment_id", "measure"]
    percentile_cols = (
        percentile_of_sorted("ascending", percent).alias(name)
        for name, percent in PERCENTILES.items()
    )
    percentiles = _sorted_readings(regular, "equipment_id").select(
        *keys, "readings", *percentile_cols
    )
    if skewed is None:
        return percentiles
    histogram = build_histogram(unpivot_readings(skewed, "equipment_id"), keys)
    return percentiles.unionByName(exact_percentiles(histogram, keys, PERCENTILES))


def detect_outliers(
    records: DataFrame,
    mad_factor: int = 6,
    min_readings: int = 20,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Find readings over `mad_factor` median absolute deviations (MAD) from the sensor's median."""
    readings = records.filter(has_sensor()).select(
        "sensor_id", "created_at_dt", *MEASURES
    )
    record_counts = readings.groupBy("sensor_id").count()
    regular, skewed = split_by_size(readings, record_counts, "sensor_id", sort_limit)
    sensor_stats = _median_and_mad_by_sorting(regular)
    if skewed is not None:
        sensor_stats = sensor_stats.unionByName(_median_and_mad_by_counting(skewed))

    measure_values = (
        F.when(F.col("measure") == name, F.col(name)) for name in MEASURES
    )
    threshold = F.col("median_deviation") * mad_factor
    return (
        Lookup(sensor_stats.filter(F.col("readings") >= min_readings), "sensor_id")
        .join_to(readings)
        .withColumn("reading", F.coalesce(*measure_values))
        .filter(
            is_valid_reading("reading")
            & (_abs_deviation(F.col("reading")) > threshold)
            & (threshold > 0)
        )
        .withColumn("median_deviation", F.col("median_deviation").cast(READING))
        .select(
            "sensor_id",
            "created_at_dt",
            "measure",
            "reading",
            "sensor_median",
            "median_deviation",
        )
    )


def _abs_deviation(reading: Column) -> Column:
    return F.abs(reading - F.col("sensor_median"))


def _median_and_mad_by_sorting(records: DataFrame) -> DataFrame:
    return (
        _sorted_readings(records, "sensor_id")
        .withColumn("sensor_median", percentile_of_sorted("ascending", 50))
        .withColumn("distances", F.sort_array(F.transform("ascending", _abs_deviation)))
        .withColumn("median_deviation", percentile_of_sorted("distances", 50))
        .drop("ascending", "distances")
    )


def _median_and_mad_by_counting(records: DataFrame) -> DataFrame:
    keys = ["sensor_id", "measure"]
    histogram = materialize(
        build_histogram(unpivot_readings(records, "sensor_id"), keys)
    )
    medians = exact_percentiles(histogram, keys, {"sensor_median": 50}).drop("readings")
    with_median = Lookup(medians, *keys).join_to(histogram)
    deviations = with_median.withColumn("reading", _abs_deviation(F.col("reading")))
    return exact_percentiles(
        deviations, [*keys, "sensor_median"], {"median_deviation": 50}
    )
