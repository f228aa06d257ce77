"""Impute missing vibration readings from the temperature in the same record."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.functions.clock import timestamp_literal
from faultmart.functions.records import has_sensor, has_time, is_valid_reading
from faultmart.operators.joins import Lookup
from faultmart.schemas import MEASURES

# Readings more than this many standard deviations from their sensor's mean are treated as outliers.
_SPIKE_DEVIATIONS = 3
# Tolerance of half a 0.01 step, so that constant readings fall within their own outlier bounds.
_RESOLUTION = 0.005


def _fit_linear_models(training: DataFrame) -> DataFrame:
    """Fit a least-squares regression of vibration on temperature per sensor, excluding outliers."""
    bounds = training.groupBy("sensor_id").agg(
        *(F.avg(name).alias(f"usual_{name}") for name in MEASURES),
        *(
            (F.stddev_pop(name) * _SPIKE_DEVIATIONS + _RESOLUTION).alias(
                f"leeway_{name}"
            )
            for name in MEASURES
        ),
    )
    inliers = Lookup(bounds, "sensor_id").join_to(training)
    for name in MEASURES:
        inliers = inliers.filter(f"abs({name} - usual_{name}) <= leeway_{name}")
    # Two points always fit a line perfectly, so shrink the slope towards zero for small samples.
    shrinkage_factor = F.greatest(F.count("*") - 2, F.lit(0)) / (F.count("*") - 1.5)
    return inliers.groupBy("sensor_id").agg(
        F.count("*").alias("records"),
        *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
        (F.stddev_pop("temperature") * _SPIKE_DEVIATIONS).alias("leeway"),
        (
            F.zeroifnull(F.regr_slope("vibration", "temperature")) * shrinkage_factor
        ).alias("slope"),
    )


def estimate_vibration(records: DataFrame, cutoff: date) -> DataFrame:
    """Estimate vibration where it is missing or invalid (`lost`), or `held_out` from the cutoff on.

    Each sensor's model is fitted on its complete records before the cutoff. Temperatures are
    clipped to the sensor's normal range to avoid extrapolation. Sensors without training data fall
    back to the fleet mean.
    """
    readings = records.filter(
        has_time() & has_sensor() & is_valid_reading("temperature")
    ).select("sensor_id", "created_at_dt", *MEASURES)
    is_missing = F.isnull("vibration") | ~is_valid_reading("vibration")
    before_cutoff = F.col("created_at_dt") < timestamp_literal(cutoff.isoformat())
    training = readings.filter(before_cutoff & is_valid_reading("vibration")).select(
        "sensor_id", *(F.col(name).cast("double") for name in MEASURES)
    )
    models = Lookup(_fit_linear_models(training), "sensor_id")
    fleet_mean = models.rows.select(
        F.sum(F.expr("mean_vibration * records")) / F.sum("records")
    )

    temperature_delta = F.col("temperature") - F.col("mean_temperature")
    clipped_delta = F.greatest(
        F.least(temperature_delta, F.col("leeway")), -F.col("leeway")
    )
    prediction = F.col("mean_vibration") + F.col("slope") * clipped_delta
    return models.join_to(readings.filter(is_missing | ~before_cutoff), "left").select(
        *readings.columns,
        F.when(is_missing, "lost").otherwise("held_out").alias("role"),
        F.coalesce(prediction, fleet_mean.scalar(), F.lit(0.0)).alias("estimate"),
    )
