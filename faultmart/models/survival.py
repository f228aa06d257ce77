"""Survival analysis of the time between errors, by equipment group."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultmart.analytics.incidents import incident_gaps
from faultmart.analytics.patterns import daily_failure_counts
from faultmart.functions.clock import day_of
from faultmart.functions.records import is_error
from faultmart.operators.attribution import get_current_groups
from faultmart.operators.joins import Lookup
from faultmart.sources.scratch import materialize

# Newton's method converges quadratically, so a step this small gives about 12 correct digits.
_CONVERGENCE_TOLERANCE = 1e-6


def estimate_survival_curve(
    records: DataFrame, pairs: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the Kaplan-Meier probability of staying error-free beyond `days` after an error day.

    Each equipment's last interval is right-censored at the latest error date in the dataset.
    """
    errors_df = records.filter(is_error())
    censor_date = errors_df.select(F.max(day_of("created_at_dt"))).scalar()
    next_error_date = F.lead("day").over(
        Window.partitionBy("equipment_id").orderBy("day")
    )
    durations_df = (
        daily_failure_counts(errors_df, pairs)
        .withColumn("next_day", next_error_date)
        .withColumn("days", F.datediff(F.coalesce("next_day", censor_date), "day"))
        .join(get_current_groups(dimension), "equipment_id")
        .groupBy("group_name", "days")
        .agg(F.count("*").alias("spells"), F.count("next_day").alias("failed"))
    )
    group_window = Window.partitionBy("group_name")
    survival = F.product(1 - F.col("failed") / F.col("at_risk")).over(
        group_window.orderBy("days")
    )
    return (
        durations_df.withColumn(
            "at_risk", F.sum("spells").over(group_window.orderBy(F.desc("days")))
        )
        .filter("failed > 0")
        .select("group_name", "days", "at_risk", "failed", survival.alias("survival"))
    )


def fit_weibull(
    records: DataFrame, pairs: DataFrame, dimension: DataFrame, min_intervals: int = 10
) -> DataFrame:
    """Fit a Weibull distribution to each group's intervals between incidents.

    Returns maximum likelihood estimates of the shape (`beta`) and scale (`eta_hours`). A shape
    above 1 indicates wear-out, and below 1 indicates clustered failures. Both are null if a group
    has too few intervals or they are all equal. All groups are fitted together with one aggregation
    per Newton step, so no group has to fit in a single task.
    """
    # Wrap the join key in a struct to make the join null-safe.
    intervals_df = materialize(
        incident_gaps(records, pairs)
        .filter("hours IS NOT NULL")
        .join(get_current_groups(dimension), "equipment_id")
        .select(F.struct("group_name").alias("group"), "hours")
    )
    can_fit = (F.count("*") >= min_intervals) & (F.min("hours") < F.max("hours"))
    moment_estimate = F.try_divide(
        F.lit(math.pi / math.sqrt(6)), F.stddev_pop(F.log("hours"))
    )
    initial_estimates_df = intervals_df.groupBy("group").agg(
        F.count("*").alias("spells"),
        F.max("hours").alias("longest"),
        F.when(can_fit, moment_estimate).alias("beta"),
        F.lit(0.0).alias("low"),
        F.lit(math.inf).alias("high"),
    )
    estimates = Lookup(initial_estimates_df, "group")
    while True:
        estimates = Lookup(_newton_step(estimates.join_to(intervals_df)), "group")
        if estimates.rows.filter(
            F.abs("step") > F.col("beta") * _CONVERGENCE_TOLERANCE
        ).isEmpty():
            return estimates.rows.select(
                "group.group_name", "spells", "beta", "eta_hours"
            )


def _newton_step(intervals_df: DataFrame) -> DataFrame:
    """Update each `beta` toward the root of the profile score, bracketed by `low` and `high`."""
    beta, score = F.col("beta"), F.col("score")
    # Normalize by the longest duration to avoid overflow when exponentiating.
    x = F.log(F.col("hours") / F.col("longest"))
    weight = F.exp(beta * x)
    moments_df = intervals_df.groupBy(
        "group", "spells", "longest", "beta", "low", "high"
    ).agg(
        F.avg(x).alias("mean"),
        F.avg(weight).alias("weight"),
        (F.sum(weight * x) / F.sum(weight)).alias("tilted_mean"),
        (F.sum(weight * x * x) / F.sum(weight)).alias("tilted_square"),
    )
    derivative = F.col("tilted_square") - F.col("tilted_mean") ** 2 + beta**-2
    newton = beta - score / derivative
    bisection = (F.col("low") + F.col("high")) / 2
    next_beta = F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise(
        bisection
    )
    log_weight = F.log("weight") + F.col("step") * F.col("tilted_mean")
    return (
        moments_df.withColumn("score", F.col("tilted_mean") - F.col("mean") - 1 / beta)
        .withColumns(
            {
                "low": F.when(score < 0, beta).otherwise(F.col("low")),
                "high": F.when(score > 0, beta).otherwise(F.col("high")),
            }
        )
        .withColumn("step", next_beta - beta)
        .withColumn("beta", beta + F.col("step"))
        .withColumn("eta_hours", F.col("longest") * F.exp(log_weight / beta))
        .select(
            "group", "spells", "longest", "beta", "low", "high", "step", "eta_hours"
        )
    )
