"""Jobs that fit models to the stored records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultmart.models import outlook, survival
from faultmart.models.imputation import estimate_vibration
from faultmart.models.profiles import cluster_sensors
from faultmart.models.regimes import detect_failure_regimes
from faultmart.sources.inputs import Inputs
from faultmart.sources.scratch import create_scratch_folder

# Default train/test split: models train on records before this date and are evaluated on the rest.
DEFAULT_CUTOFF = date(2020, 6, 1)


def group_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's probability of staying error-free for N days after a day with errors.

    The Kaplan-Meier curve shows how soon a repair should be reinspected. Intervals that have not
    ended yet are included as right-censored observations.
    """
    inputs = Inputs(spark, data_dir)
    return survival.estimate_survival_curve(
        inputs.history, inputs.pairs, inputs.dimension
    )


def group_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each group's intervals between incidents.

    The shape, `beta`, distinguishes wear-out, random and clustered failures. Preventive replacement
    is only worthwhile when it exceeds 1. A group needs at least ten intervals, not all equal.
    """
    inputs = Inputs(spark, data_dir)
    return survival.fit_weibull(inputs.history, inputs.pairs, inputs.dimension)


def equipment_failure_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each equipment's failure rate to show when it degraded or recovered.

    Returns one row per constant-rate regime, with its first week, last week and failures. A new
    regime starts only when the change outweighs a fixed penalty.
    """
    inputs = Inputs(spark, data_dir)
    return detect_failure_regimes(inputs.history, inputs.pairs)


def predict_sensor_failure(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each sensor's probability of logging an error in the week starting at the cutoff.

    Use this to prioritize that week's inspections. The model trains only on records before the
    cutoff, and `failed` holds the observed outcome.
    """
    inputs = Inputs(spark, data_dir)
    model_path = (
        model_path or f"{create_scratch_folder(spark, 'model').path}/sensor_risk"
    )
    return outlook.predict_sensor_risk(inputs.history, inputs.pairs, cutoff, model_path)


def forecast_equipment_failures(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast daily failures per equipment for the 14 days starting at the cutoff.

    Use this to plan staffing and spare parts. The `forecast` uses only records before the cutoff
    and is returned with a naive `baseline` and the `actual` count.
    """
    inputs = Inputs(spark, data_dir)
    return outlook.forecast_daily_failures(inputs.history, inputs.pairs, cutoff)


def equipment_time_to_next_error(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the days from the cutoff to each equipment's next error, for scheduling inspections.

    Predictions use only records before the cutoff and are capped at 28 days. `actual_days` holds
    the observed outcome.
    """
    inputs = Inputs(spark, data_dir)
    return outlook.predict_time_to_next_error(inputs.history, inputs.pairs, cutoff)


def impute_vibration(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Impute missing vibration readings, and predict held-out ones to measure accuracy.

    Null and zero readings count as missing. Each is estimated from the record's temperature using a
    per-sensor linear regression fitted to records before the cutoff.
    """
    return estimate_vibration(Inputs(spark, data_dir).history, cutoff)


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into five operating profiles by the level and spread of their readings.

    Sensors with the same profile can share alarm thresholds. A sensor needs at least ten records
    with both readings.
    """
    return cluster_sensors(Inputs(spark, data_dir).history)
