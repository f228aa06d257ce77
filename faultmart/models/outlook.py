"""Failure forecasts based on the records before a cutoff (midnight at the start of a given day).

Training examples come from every week before the cutoff in which the fleet has records. A week's
start is its forecast origin: features use data before the origin, and labels use data from the
origin to the cutoff. Each result also includes the actual outcome, as far as it was recorded.
Records from the cutoff on are used for nothing else.
"""

import math
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultmart.analytics.patterns import daily_failure_counts
from faultmart.functions.clock import day_of, seconds_between
from faultmart.functions.records import has_sensor, is_error, is_warning
from faultmart.operators.attribution import join_to_equipment
from faultmart.schemas import TIMESTAMP
from faultmart.sources.scratch import materialize

DAYS_PER_WEEK = 7

_SECONDS_PER_DAY = 86_400
_MINUTE_IN_DAYS = 60 / _SECONDS_PER_DAY


def _midnight_timestamp(day: date) -> Column:
    return F.lit(day.isoformat()).cast(TIMESTAMP)


def _add_age_and_week(daily: DataFrame, cutoff: date) -> DataFrame:
    """Add `age` in days and `week`, counted back from the cutoff. Both are 1 on the day before."""
    with_age = daily.withColumn("age", F.datediff(F.lit(cutoff), "day"))
    return with_age.withColumn("week", F.ceil(F.col("age") / DAYS_PER_WEEK))


def _chronological_window(key: str) -> WindowSpec:
    """Return a window over each key's weeks, oldest first. The date range bounds partition size."""
    return Window.partitionBy(key).orderBy(F.desc("week"))


def _aggregate_at_origins(
    weekly: DataFrame, key: str, half_lives: dict[str, float], **window_cols: Column
) -> DataFrame:
    """Return each key's latest `week` with records as of each origin (`weeks_back` from the cutoff).

    The `_decayed_sum` columns named in `half_lives` are accumulated over the key's full history and
    decayed to the origin. Running sums keep the cost linear in the number of origins, not quadratic.
    """
    weekly = materialize(weekly)
    origins = weekly.select(
        F.array_append(F.collect_set("week"), F.lit(0).cast("long"))
    ).scalar()
    running_sums = {
        name: F.sum(name).over(_chronological_window(key)) for name in half_lives
    }
    next_week = F.lead("week", 1, 0).over(_chronological_window(key))
    matching_origins = F.filter(
        "origins", lambda origin: origin.between(F.col("next_week"), F.col("week") - 1)
    )
    decayed_sums = {
        name: F.zeroifnull(
            F.try_divide(
                name, F.pow(0.5, F.col("weeks_back") * DAYS_PER_WEEK / half_life)
            )
        )
        for name, half_life in half_lives.items()
    }
    return (
        weekly.withColumns(running_sums | window_cols | {"next_week": next_week})
        .withColumn("origins", origins)
        .withColumn("weeks_back", F.explode(matching_origins))
        .withColumns(decayed_sums)
    )


def _decayed_sum(value: Column, half_life: float) -> Column:
    """Sum `value` before the cutoff, with a weight that halves every `half_life` days of `age`."""
    before_cutoff = F.col("age") > 0
    return F.sum(
        F.when(
            before_cutoff, value * F.pow(0.5, (F.col("age") - 1) / half_life)
        ).otherwise(0.0)
    )


def _add_pseudo_observations(
    examples: DataFrame, features: list[str], outcomes: list[dict]
) -> DataFrame:
    """Add pseudo-observations with all-zero features, so empty or single-class data can be fitted."""
    rows = (
        F.struct(*(F.lit(v).alias(name) for name, v in outcome.items()))
        for outcome in outcomes
    )
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in features), F.inline(F.array(*rows))
    )
    return examples.select(prior.columns).unionByName(prior)


_SENSOR_FEATURES = [
    "slow_rate",
    "fast_rate",
    "just_failed",
    "open_warning",
    "equipment_rate",
]


def build_sensor_examples(
    records: DataFrame, pairs: DataFrame, cutoff: date
) -> DataFrame:
    """Build features per known sensor and origin; `label` is whether the sensor failed that week."""
    event_time = F.col("created_at_dt")
    daily = (
        records.filter(has_sensor() & (event_time < _midnight_timestamp(cutoff)))
        .groupBy("sensor_id", day_of("created_at_dt").alias("day"))
        .agg(
            F.count("*").alias("failures"),
            F.max(F.when(is_error(), event_time)).alias("last_error"),
            F.max(F.when(is_warning(), event_time)).alias("last_warning"),
        )
    )
    had_error = F.col("last_error").isNotNull()
    recent_warning = F.max(
        F.when((F.col("age") % DAYS_PER_WEEK).between(1, 2), F.col("last_warning"))
    )
    has_open_warning = F.coalesce(
        F.max("last_error") < recent_warning, recent_warning.isNotNull()
    )
    half_lives = {"slow_rate": 180, "fast_rate": 30, "just_failed": 2}
    weekly = (
        _add_age_and_week(daily, cutoff)
        .groupBy("sensor_id", "week")
        .agg(
            F.sum("failures").alias("failures"),
            F.bool_or(had_error).alias("failed"),
            has_open_warning.alias("unanswered"),
            *(
                _decayed_sum(had_error.cast("int"), h).alias(name)
                for name, h in half_lives.items()
            ),
        )
    )
    origins = _aggregate_at_origins(
        weekly,
        "sensor_id",
        half_lives,
        past_failures=F.sum("failures").over(_chronological_window("sensor_id")),
        fails_next=F.lead("failed", 1, False).over(_chronological_window("sensor_id")),
    )
    sensor_examples = materialize(
        origins.selectExpr(
            "sensor_id",
            "weeks_back",
            "past_failures",
            "log1p(slow_rate) AS slow_rate",
            "log1p(fast_rate) AS fast_rate",
            "just_failed",
            "double(unanswered AND week = weeks_back + 1) AS open_warning",
            "double(fails_next AND next_week = weeks_back) AS label",
        )
    )
    equipment_rates = (
        join_to_equipment(sensor_examples, pairs)
        .groupBy("equipment_id", "weeks_back")
        .agg(F.avg("fast_rate").alias("rate"))
    )
    max_equipment_rates = (
        pairs.join(equipment_rates, "equipment_id")
        .groupBy("sensor_id", "weeks_back")
        .agg(F.max("rate").alias("equipment_rate"))
    )
    return sensor_examples.join(
        max_equipment_rates, ["sensor_id", "weeks_back"], "left"
    ).withColumn("equipment_rate", F.coalesce("equipment_rate", "fast_rate"))


def predict_sensor_risk(
    records: DataFrame, pairs: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict each known sensor's `probability` of an error next week; `failed` is the outcome.

    Fits a logistic regression on the sensor's long- and short-term rates of days with errors,
    whether it has a recent warning with no subsequent error, and its equipment's error rate. The
    model is saved to `model_path`, which must not exist yet, and reloaded for scoring.
    """
    examples = materialize(build_sensor_examples(records, pairs, cutoff))
    training = _add_pseudo_observations(
        examples.filter("weeks_back > 0"),
        _SENSOR_FEATURES,
        [{"label": 0.0}, {"label": 1.0}],
    )
    stages = [
        VectorAssembler(inputCols=_SENSOR_FEATURES, outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="probability"
        ),
    ]
    Pipeline(stages=stages).fit(training).save(model_path)

    event_time = F.col("created_at_dt")
    end = cutoff + timedelta(days=DAYS_PER_WEEK)
    in_week = (event_time >= _midnight_timestamp(cutoff)) & (
        event_time < _midnight_timestamp(end)
    )
    failed_sensors = records.filter(is_error() & in_week).select(
        "sensor_id", F.lit(True).alias("failed")
    )
    return (
        PipelineModel.load(model_path)
        .transform(examples.filter("weeks_back = 0"))
        .join(failed_sensors.distinct(), "sensor_id", "left")
        .select(
            "sensor_id",
            "past_failures",
            "probability",
            F.isnotnull("failed").alias("failed"),
        )
    )


def forecast_daily_failures(
    records: DataFrame,
    pairs: DataFrame,
    cutoff: date,
    horizon: int = 14,
    half_life: float = 60,
) -> DataFrame:
    """Forecast daily failures per known equipment for `horizon` days from the cutoff.

    `forecast` is the equipment's exponentially weighted daily rate, scaled by the fleet's
    day-of-week seasonality. `baseline` repeats the last week (seasonal naive), and `actual` is the
    observed count.
    """
    end = cutoff + timedelta(days=horizon)
    counts = materialize(
        daily_failure_counts(
            records.filter(F.col("created_at_dt") < _midnight_timestamp(end)), pairs
        ).withColumn("age", F.datediff(F.lit(cutoff), "day"))
    )
    age, failures = F.col("age"), F.col("failures")
    # Apply add-one smoothing so that a short history doesn't give any weekday a zero factor.
    weekday_totals = (
        F.sum(F.when(F.weekday("day") == weekday, failures).otherwise(0)) + 1
        for weekday in range(DAYS_PER_WEEK)
    )
    weekday_factors = F.transform(
        "totals", lambda n: n * DAYS_PER_WEEK / (F.col("total") + DAYS_PER_WEEK)
    )
    seasonality = (
        counts.filter(age > 0)
        .agg(F.array(*weekday_totals).alias("totals"), F.sum(failures).alias("total"))
        .select(weekday_factors)
    )
    # Assume at least one week of exposure, so that a single burst doesn't inflate the daily rate.
    decay = 0.5 ** (1 / half_life)
    exposure = (1 - F.pow(decay, F.greatest(F.max(age), F.lit(DAYS_PER_WEEK)))) / (
        1 - decay
    )
    near_cutoff = F.when(age <= DAYS_PER_WEEK, F.struct(age, failures))
    equipment_stats = counts.groupBy("equipment_id").agg(
        F.max(age).alias("known_days"),
        (_decayed_sum(failures, half_life) / exposure).alias("rate"),
        F.map_from_entries(F.collect_list(near_cutoff)).alias("by_age"),
    )
    days_ahead = F.col("ahead")
    return (
        equipment_stats.filter("known_days > 0")
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .withColumn("day", F.date_add(F.lit(cutoff), days_ahead))
        .select(
            "equipment_id",
            "day",
            (F.col("rate") * F.get(seasonality.scalar(), F.weekday("day"))).alias(
                "forecast"
            ),
            F.zeroifnull(
                F.try_element_at("by_age", DAYS_PER_WEEK - days_ahead % DAYS_PER_WEEK)
            ).alias("baseline"),
            F.zeroifnull(F.try_element_at("by_age", -days_ahead)).alias("actual"),
        )
    )


_EQUIPMENT_HALF_LIVES = {"slow_rate": 120, "fast_rate": 20}


def build_survival_examples(
    records: DataFrame, pairs: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build features per known equipment and origin; `label` is the days until its next error.

    If no error occurs within the horizon and before the cutoff, the example is right-censored:
    `happened` is 0 and `label` is the number of days observed.
    """
    event_time = F.col("created_at_dt")
    hour_bit = F.expr("shiftleft(1, hour(created_at_dt))")
    sensor_daily = (
        records.filter(is_error() & (event_time < _midnight_timestamp(cutoff)))
        .groupBy("sensor_id", day_of("created_at_dt").alias("day"))
        .agg(F.min(event_time).alias("first_at"), F.bit_or(hour_bit).alias("hours"))
    )
    daily = (
        join_to_equipment(sensor_daily, pairs)
        .groupBy("equipment_id", "day")
        .agg(
            F.min("first_at").alias("first_at"),
            F.bit_count(F.bit_or("hours")).alias("hours"),
        )
    )
    rates = (
        _decayed_sum(F.col("hours"), h).alias(name)
        for name, h in _EQUIPMENT_HALF_LIVES.items()
    )
    weekly = (
        _add_age_and_week(daily, cutoff)
        .groupBy("equipment_id", "week")
        .agg(F.min("first_at").alias("first_at"), *rates)
    )
    next_error_at = F.lead("first_at").over(_chronological_window("equipment_id"))
    days_to_cutoff = F.col("weeks_back") * DAYS_PER_WEEK
    days_to_error = (
        days_to_cutoff
        - seconds_between(F.col("next_at"), _midnight_timestamp(cutoff))
        / _SECONDS_PER_DAY
    )
    return _aggregate_at_origins(
        weekly, "equipment_id", _EQUIPMENT_HALF_LIVES, next_at=next_error_at
    ).select(
        "equipment_id",
        "weeks_back",
        *(F.log1p(name).alias(name) for name in _EQUIPMENT_HALF_LIVES),
        F.greatest(
            F.least(days_to_error, days_to_cutoff, F.lit(horizon)),
            F.lit(_MINUTE_IN_DAYS),
        ).alias("label"),
        (days_to_error < horizon).eqNullSafe(True).cast("double").alias("happened"),
    )


def predict_time_to_next_error(
    records: DataFrame, pairs: DataFrame, cutoff: date, horizon: int = 28
) -> DataFrame:
    """Predict the days from the cutoff to each equipment's next error, capped at the horizon.

    `predicted_days` is the median of a Weibull survival regression on the equipment's rates of
    hours with errors. `actual_days` is `censored` at the horizon if no error occurred before it.
    """
    event_time = F.col("created_at_dt")
    errors = records.filter(is_error())
    features = list(_EQUIPMENT_HALF_LIVES)
    examples = materialize(build_survival_examples(records, pairs, cutoff, horizon))
    prior = [{"label": horizon * math.e**power, "happened": 1.0} for power in (-1, 1)]
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        AFTSurvivalRegression(
            censorCol="happened", quantileProbabilities=[0.5], quantilesCol="median"
        ),
    ]
    training = _add_pseudo_observations(
        examples.filter("weeks_back > 0"), features, prior
    )
    predictions = (
        Pipeline(stages=stages)
        .fit(training)
        .transform(examples.filter("weeks_back = 0"))
    )

    in_horizon = (event_time >= _midnight_timestamp(cutoff)) & (
        event_time < _midnight_timestamp(cutoff + timedelta(days=horizon))
    )
    first_errors = (
        errors.filter(in_horizon)
        .groupBy("sensor_id")
        .agg(F.min(event_time).alias("first_at"))
    )
    days_to_error = (
        seconds_between(_midnight_timestamp(cutoff), F.min("first_at"))
        / _SECONDS_PER_DAY
    )
    outcomes = (
        join_to_equipment(first_errors, pairs)
        .groupBy("equipment_id")
        .agg(days_to_error.alias("waited"))
    )
    max_days = F.lit(float(horizon))
    return predictions.join(outcomes, "equipment_id", "left").select(
        "equipment_id",
        F.least(vector_to_array("median")[0], max_days).alias("predicted_days"),
        F.coalesce("waited", max_days).alias("actual_days"),
        F.isnull("waited").alias("censored"),
    )
