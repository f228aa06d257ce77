"""Test model fits against brute-force references and predictions against post-cutoff outcomes."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultmart.analytics.incidents import incident_gaps
from faultmart.models import outlook
from faultmart.models.profiles import FEATURES, cluster_sensors
from faultmart.models.survival import fit_weibull
from faultmart.operators.attribution import get_current_groups
from faultmart.plans import models
from faultmart.schemas import DIMENSION
from faultmart.sources.inputs import Inputs
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    make_df,
    history,
    pairs,
    reading,
    make_record,
    make_version,
    write_inputs,
)
from tests.comparison import assert_rows, collect_rows, fetch_sql_rows

CUTOFF = at("2020-06-01")
WEEK = timedelta(days=7)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def log_likelihood(hours: np.ndarray, beta: float, eta: float) -> float:
    return np.sum(
        np.log(beta / eta) + (beta - 1) * np.log(hours / eta) - (hours / eta) ** beta
    )


def test_weibull_fit_is_local_likelihood_maximum(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    gaps = incident_gaps(inputs.history, inputs.pairs).dropna()
    grouped = gaps.join(get_current_groups(inputs.dimension), "equipment_id").groupBy(
        "group_name"
    )
    durations = dict(collect_rows(grouped.agg(F.collect_list("hours"))))
    fits = collect_rows(models.group_weibull_fit(spark, data_dir))
    assert {row[0]: row[1] for row in fits} == {
        group: len(x) for group, x in durations.items()
    }
    for group, count, beta, eta in fits:
        assert (beta is None) == (eta is None) == (count < 10)
        if beta:
            hours, factors = np.array(durations[group]), (1 - 1e-5, 1, 1 + 1e-5)
            nearby_log_likelihoods = (
                log_likelihood(hours, beta * a, eta * b)
                for a in factors
                for b in factors
            )
            assert log_likelihood(hours, beta, eta) == max(nearby_log_likelihoods)


def test_identical_durations_have_no_weibull_fit(spark):
    records = history(
        spark, [make_record(CUTOFF + timedelta(hours=n)) for n in range(13)]
    )
    dimension = make_df(
        spark, DIMENSION, [make_version("k", "a", "2020-01-01", group=None)]
    )
    assert_rows(
        fit_weibull(records, pairs(spark, ("a", "1")), dimension),
        [(None, 12, None, None)],
    )


def segment_cost(counts: list[int]) -> float:
    return 20 + sum(counts) - sum(map(math.sqrt, counts)) ** 2 / len(counts)


def optimal_segmentation_cost(counts: list[int]) -> float:
    min_costs = [0.0]
    for end in range(1, len(counts) + 1):
        min_costs.append(
            min(
                min_costs[start] + segment_cost(counts[start:end])
                for start in range(end)
            )
        )
    return min_costs[-1]


def test_regimes_form_optimal_segmentation_of_all_weeks(spark, data_dir):
    weekly_counts_sql = """
        WITH {{equipment_records}}
        SELECT equipment_id, date_trunc('week', created_at_dt)::DATE AS week, count(*)
        FROM equipment_records WHERE week IS NOT NULL GROUP BY ALL
    """
    weekly_counts = defaultdict(dict)
    segments = defaultdict(list)
    for equipment, week, count in fetch_sql_rows(weekly_counts_sql, data_dir):
        weekly_counts[equipment][week] = count
    for equipment, *segment in sorted(
        collect_rows(models.equipment_failure_regimes(spark, data_dir))
    ):
        segments[equipment].append(segment)
    assert segments.keys() == weekly_counts.keys()

    for equipment, counts in weekly_counts.items():
        covered_counts, cost = [], 0
        for first_week, last_week, failures in segments[equipment]:
            assert first_week == min(counts) + WEEK * len(covered_counts)
            segment_counts = [
                counts.get(first_week + WEEK * n, 0)
                for n in range((last_week - first_week) // WEEK + 1)
            ]
            assert failures == sum(segment_counts)
            covered_counts = covered_counts + segment_counts
            cost = cost + segment_cost(segment_counts)
        assert last_week == max(counts)
        assert cost == pytest.approx(optimal_segmentation_cost(covered_counts))


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(60):
        distances = ((points[:, None] - points[rng.integers(len(points))]) ** 2).sum(
            axis=2
        )
        while distances.shape[1] < 5:
            min_distances = distances.min(axis=1)
            centroid = rng.choice(points, p=min_distances / min_distances.sum())
            distances = np.c_[distances, ((points - centroid) ** 2).sum(axis=1)]
        for _ in range(30):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize(
    "data", ["awkward_dir", "small_dir", "medium_dir", "large_dir"]
)
def test_profile_clusters_converge_to_near_optimal_cost(spark, request, data):
    data_dir = request.getfixturevalue(data)
    profiles_sql = """
        WITH {{measured}}
        SELECT sensor_id, avg(temperature), stddev_pop(temperature),
            avg(vibration), stddev_pop(vibration)
        FROM measured GROUP BY ALL HAVING count(*) >= 10
    """
    result = models.sensor_profile_clusters(spark, data_dir)
    assert_rows(result.drop("cluster"), fetch_sql_rows(profiles_sql, data_dir))
    result_pdf = result.toPandas()
    features = result_pdf[list(FEATURES)].to_numpy()
    labels = result_pdf["cluster"].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = squared_distances_to_centroids(points, labels)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert distances[np.arange(len(points)), labels].sum() <= 1.5 * best_kmeans_cost(
        points
    )


def test_sensors_with_identical_constant_profiles_share_cluster(spark):
    rows = [
        make_record(CUTOFF, str(n), temperature=0.1)
        for n in range(6)
        for _ in range(10 + n)
    ]
    expected = [(str(n), 0.1, 0.0, 1.0, 0.0, 0) for n in range(6)]
    assert_rows(cluster_sensors(history(spark, rows)), expected)


@pytest.mark.parametrize("sensors", [1, 3, 5])
def test_up_to_five_distinct_profiles_get_separate_clusters(spark, sensors):
    rows = [make_record(CUTOFF, str(n), temperature=10**n) for n in range(sensors)] * 10
    clusters = cluster_sensors(history(spark, rows)).select("cluster")
    assert_rows(clusters, [(n,) for n in range(sensors)])


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_sensor_risk_outperforms_failure_count_baseline(spark, large_dir, tmp_path):
    outcomes_sql = """
        SELECT sensor_id, count(*) FILTER (created_at_dt < '2020-06-01') AS past,
            0 < count(*) FILTER (
                log_level = 'ERROR' AND created_at_dt::DATE BETWEEN '2020-06-01' AND '2020-06-07'
            )
        FROM failure_history WHERE sensor_id <> '' GROUP BY ALL HAVING past > 0
    """
    result = models.predict_sensor_failure(
        spark, large_dir, model_path=str(tmp_path / "model")
    )
    assert_rows(result.drop("probability"), fetch_sql_rows(outcomes_sql, large_dir))
    assert (tmp_path / "model/metadata").exists()
    result_pdf = result.toPandas()
    assert result_pdf.probability.between(0, 1).all()
    baseline_auc = area_under_roc(result_pdf.past_failures, result_pdf.failed)
    assert area_under_roc(result_pdf.probability, result_pdf.failed) > baseline_auc


def test_forecast_outperforms_seasonal_naive_and_constant_baselines(spark, large_dir):
    outcomes_sql = """
        WITH {{equipment_records}},
        days AS (
            SELECT equipment_id, created_at_dt::DATE - DATE '2020-06-01' AS n, count(*) AS records
            FROM equipment_records GROUP BY ALL
        )
        SELECT equipment_id, DATE '2020-06-01' + ahead::INTEGER,
            coalesce(sum(records) FILTER (n = ahead % 7 - 7), 0),
            coalesce(sum(records) FILTER (n = ahead), 0)
        FROM (SELECT *, unnest(range(14)) AS ahead FROM days)
        GROUP BY equipment_id, ahead HAVING min(n) < 0
    """
    result = models.forecast_equipment_failures(spark, large_dir)
    assert_rows(result.drop("forecast"), fetch_sql_rows(outcomes_sql, large_dir))
    result_pdf = result.toPandas()
    assert result_pdf.forecast.between(0, np.inf, inclusive="left").all()
    mse = ((result_pdf.forecast - result_pdf.actual) ** 2).mean()
    assert mse <= 0.9 * ((result_pdf.baseline - result_pdf.actual) ** 2).mean()
    assert mse < result_pdf.actual.var(ddof=0)


def test_time_to_next_error_outperforms_median_baseline(spark, large_dir):
    outcomes_sql = """
        WITH {{equipment_errors}}
        SELECT equipment_id, least(min(days) FILTER (days >= 0), 28) AS waited, waited = 28
        FROM (
            SELECT *, epoch(created_at_dt - TIMESTAMP '2020-06-01') / 86400 AS days
            FROM equipment_errors
        )
        GROUP BY equipment_id HAVING min(days) < 0
    """
    result = models.equipment_time_to_next_error(spark, large_dir)
    assert_rows(result.drop("predicted_days"), fetch_sql_rows(outcomes_sql, large_dir))
    result_pdf = result.toPandas()
    assert result_pdf.predicted_days.between(0, 28).all()
    mae = (result_pdf.predicted_days - result_pdf.actual_days).abs().mean()
    assert mae < (result_pdf.actual_days.median() - result_pdf.actual_days).abs().mean()


def test_vibration_imputation_outperforms_sensor_mean_baseline(spark, medium_dir):
    eligible_sql = """
        SELECT *, coalesce(vibration, 0) = 0 AS lost,
            NOT lost AND created_at_dt < '2020-06-01' AS seen
        FROM failure_history
        WHERE created_at_dt IS NOT NULL AND sensor_id <> '' AND temperature <> 0
    """
    unseen_sql = f"""
        SELECT sensor_id, created_at_dt, temperature, vibration, if(lost, 'lost', 'held_out')
        FROM ({eligible_sql}) WHERE NOT seen
    """
    means_sql = f"SELECT sensor_id, avg(vibration) FROM ({eligible_sql}) WHERE seen GROUP BY ALL"
    result = models.impute_vibration(spark, medium_dir)
    assert_rows(result.drop("estimate"), fetch_sql_rows(unseen_sql, medium_dir))
    result_pdf = result.toPandas().astype({"vibration": float})
    assert np.isfinite(result_pdf.estimate).all()
    result_pdf["usual"] = result_pdf.sensor_id.map(
        dict(fetch_sql_rows(means_sql, medium_dir))
    )
    holdout_pdf = result_pdf[result_pdf.role == "held_out"].dropna()
    mae = (holdout_pdf.estimate - holdout_pdf.vibration).abs().mean()
    assert mae <= 0.8 * (holdout_pdf.usual - holdout_pdf.vibration).abs().mean()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (models.predict_sensor_failure, ["sensor_id", "probability"]),
        (models.forecast_equipment_failures, ["equipment_id", "day", "forecast"]),
        (models.equipment_time_to_next_error, ["equipment_id", "predicted_days"]),
        (
            models.impute_vibration,
            ["sensor_id", "created_at_dt", "temperature", "estimate"],
        ),
    ],
)
def test_post_cutoff_records_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, columns
):
    def perturb_future_record(
        time, level, sensor, temperature, vibration, *audit_fields
    ) -> tuple:
        if time and time >= CUTOFF:
            level = "WARNING" if level == "ERROR" else "ERROR"
            vibration = reading(12_345)
        return time, level, sensor, temperature, vibration, *audit_fields

    tables = generate_edge_case_tables(seed=1)
    perturbed_history = [
        perturb_future_record(*row) for row in tables["failure_history"]
    ]
    assert perturbed_history != tables["failure_history"]
    perturbed_dir = write_inputs(
        tmp_path, **tables | {"failure_history": perturbed_history}
    )
    expected = collect_rows(job(spark, awkward_dir).select(columns))
    assert_rows(job(spark, perturbed_dir).select(columns), expected)


def test_training_sets_include_labels_from_full_history(spark):
    def decay_weight(age_days: int) -> float:
        return 0.5 ** ((age_days - 1) / 30) if age_days > 0 else 0

    days_back = {"1": [7 * 41, 7 * 40 - 2], "2": [7 * 20, 3]}
    rows = [
        make_record(CUTOFF - timedelta(n), sensor)
        for sensor in days_back
        for n in days_back[sensor]
    ]
    records = history(spark, rows)
    equipment_sensors = pairs(spark, ("a", "1"), ("b", "2"))

    sensor_examples = outlook.build_sensor_examples(
        records, equipment_sensors, CUTOFF.date()
    ).where("sensor_id = '1'")
    ages_by_origin = {
        origin: [n - 7 * origin for n in days_back["1"]] for origin in (40, 20, 1, 0)
    }
    assert_rows(
        sensor_examples.select("weeks_back", "label", "fast_rate"),
        [
            (origin, float(origin == 40), math.log1p(sum(map(decay_weight, ages))))
            for origin, ages in ages_by_origin.items()
        ],
    )
    survival_examples = outlook.build_survival_examples(
        records, equipment_sensors, CUTOFF.date(), 28
    ).where("weeks_back > 0")
    assert_rows(
        survival_examples.select("equipment_id", "weeks_back", "label", "happened"),
        [
            ("a", 40, 2.0, 1.0),
            ("a", 20, 28.0, 0.0),
            ("a", 1, 7.0, 0.0),
            ("b", 1, 4.0, 1.0),
        ],
    )
