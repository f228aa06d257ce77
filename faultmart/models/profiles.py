"""Operating profiles: sensors clustered by the mean and standard deviation of their readings."""

import math
import warnings
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.analytics.readings import population_stddev
from faultmart.functions.records import has_complete_readings
from faultmart.session import run_concurrently
from faultmart.sources.scratch import materialize

FEATURES = ("mean_temperature", "std_temperature", "mean_vibration", "std_vibration")

_TRIAL_ITERATIONS = 3
_MAX_ITERATIONS = 500
# A standard deviation below this fraction of the feature's mean is only floating-point noise.
_RELATIVE_TOLERANCE = 1e-12


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (
        (F.col(name) - mean) / stddev
        if stddev > _RELATIVE_TOLERANCE * abs(mean)
        else F.lit(0.0)
    )


def cluster_sensors(
    records: DataFrame, n_clusters: int = 5, min_readings: int = 10, n_init: int = 4
) -> DataFrame:
    """Return each sensor's four `FEATURES` and its k-means `cluster` on the standardised features.

    Runs `n_init` seeded initialisations for a few iterations, then refits the best to convergence.
    """
    profiles = materialize(
        records.filter(has_complete_readings())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
            population_stddev("temperature").alias("std_temperature"),
            F.avg(F.col("vibration").cast("double")).alias("mean_vibration"),
            population_stddev("vibration").alias("std_vibration"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )
    n_sensors, *moments = profiles.agg(
        F.count("*"), *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if not n_sensors:
        return profiles.withColumn("cluster", F.lit(0))
    scaled = (
        _standardise(name, *stats)
        for name, stats in zip(FEATURES, moments, strict=True)
    )
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit(seed: int, max_iterations: int, tolerance: float = 0.0) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=n_clusters, initSteps=3, solver="row", predictionCol="cluster"
        )
        return (
            kmeans.setSeed(seed)
            .setMaxIter(max_iterations)
            .setTol(tolerance)
            .fit(points)
        )

    trials = run_concurrently(
        records.sparkSession,
        *(partial(fit, seed, _TRIAL_ITERATIONS) for seed in range(n_init)),
    )
    cost, best_seed = min(
        (trial.summary.trainingCost, seed) for seed, trial in enumerate(trials)
    )
    # One outlier can compress all other standardised points, so scale tolerance by cluster radius.
    model = fit(
        best_seed, _MAX_ITERATIONS, tolerance=1e-3 * math.sqrt(cost / n_sensors)
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn(
            f"the clusters had not settled after {_MAX_ITERATIONS} rounds", stacklevel=2
        )
    return model.transform(points).drop("features")
