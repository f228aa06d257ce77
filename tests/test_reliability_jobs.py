"""Test the failure pattern and sensor reading jobs against hand-computed results."""

from datetime import timedelta

import pytest

from faultmart.plans import models, readings, reliability
from tests.builders import at, day, reading, make_record, make_version, write_inputs
from tests.comparison import assert_rows

AUGUST = day("2020-08-01")
SEPTEMBER = day("2020-09-01")
MONDAY = at("2020-06-01 23:00")


@pytest.fixture(scope="module")
def days_dir(tmp_path_factory) -> str:
    """Write inputs for one equipment group: `a` fails on days 0, 1 and 7, `b` on days 4 and 5."""
    failure_days = {"a": [0, 0, 1, 7], "b": [4, 5]}
    return write_inputs(
        tmp_path_factory.mktemp("days"),
        failure_history=[
            make_record(MONDAY + timedelta(n), sensor)
            for sensor in failure_days
            for n in failure_days[sensor]
        ],
        equipment_sensors=[
            (equipment, equipment, AUGUST) for equipment in failure_days
        ],
        dim_equipment=[
            make_version(equipment, equipment, "2020-01-01")
            for equipment in failure_days
        ],
    )


def test_daily_series_fills_gaps_and_uses_seven_day_rolling_window(spark, days_dir):
    daily_metrics = [(2, 2, 2, 1), (1, 3, 3, 2), *[(0, 3, 3, 0)] * 5, (1, 2, 4, 1)]
    expected = [
        ("a", (MONDAY + timedelta(n)).date(), *row)
        for n, row in enumerate(daily_metrics)
    ]
    expected += [
        ("b", day("2020-06-05"), 1, 1, 1, 1),
        ("b", day("2020-06-06"), 1, 2, 2, 2),
    ]
    assert_rows(reliability.equipment_daily_failure_series(spark, days_dir), expected)


def test_hour_profile_covers_every_hour_of_week(spark, days_dir):
    error_counts = {(1, 23): 3, (2, 23): 1, (5, 23): 1, (6, 23): 1}
    week_slots = ((weekday, hour) for weekday in range(1, 8) for hour in range(24))
    expected = [
        ("A", *slot, error_counts.get(slot, 0), error_counts.get(slot, 0) / 6)
        for slot in week_slots
    ]
    assert_rows(reliability.group_error_hour_profile(spark, days_dir), expected)


def test_censored_intervals_count_as_at_risk_but_not_as_failures(spark, days_dir):
    # Intervals end in failure after 1, 1 and 6 days. The final ones are censored at 0 and 2 days.
    curve = models.group_survival_curve(spark, days_dir)
    assert_rows(curve, [("A", 1, 4, 2, 0.5), ("A", 6, 1, 1, 0.0)])


def test_pareto_class_thresholds_are_inclusive(spark, tmp_path):
    failure_counts = {"1": 32, "2": 3, "3": 3, "4": 2, "": 9, None: 9}
    rows = [
        make_record(None, sensor)
        for sensor, count in failure_counts.items()
        for _ in range(count)
    ]
    assert_rows(
        reliability.sensor_failure_pareto(
            spark, write_inputs(tmp_path, failure_history=rows)
        ),
        [
            ("1", 32, 0.8, "A"),
            ("2", 3, 0.95, "B"),
            ("3", 3, 0.95, "B"),
            ("4", 2, 1.0, "C"),
        ],
    )


@pytest.fixture(scope="module")
def shared_dir(tmp_path_factory) -> str:
    """Write inputs where `a` and `b` share sensor 9, and sensor 6 has moved from `c` to `b`."""
    slots = {"10": [0, 1, 2], "9": range(6), "8": [3, 4, 5], "7": [0, 1], "5": range(6)}
    current_pairs = [
        ("a", "10"),
        ("a", "9"),
        ("a", "7"),
        ("b", "9"),
        ("b", "8"),
        ("b", "6"),
        ("d", "5"),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("shared"),
        failure_history=[
            make_record(MONDAY + timedelta(minutes=5 * n), sensor)
            for sensor in slots
            for n in slots[sensor]
        ],
        equipment_sensors=[(*pair, SEPTEMBER) for pair in current_pairs]
        + [("c", "6", AUGUST)],
    )


def test_cluster_spans_equipment_through_shared_sensor(spark, shared_dir):
    expected = [("10", "10", 3, 1), ("9", "10", 3, 2), ("8", "10", 3, 1)]
    assert_rows(reliability.cofailure_clusters(spark, shared_dir), expected)


def test_linked_equipment_counts_shared_sensor_once(spark, shared_dir):
    expected = [(equipment, "a", 3, 5, 14) for equipment in "abc"] + [
        ("d", "d", 1, 1, 6)
    ]
    assert_rows(reliability.linked_equipment_sets(spark, shared_dir), expected)


def test_outlier_must_exceed_six_median_absolute_deviations(spark, tmp_path):
    # These 20 values have median 10 and median absolute deviation 1, both using the lower median.
    values = [9] * 8 + [10] * 2 + [11] * 8 + [16, 16.01]
    rows = [make_record(None, "1", temperature=value) for value in [*values, 0, None]]
    rows += [
        make_record(None, "too few", temperature=value) for value in [*values[:18], 99]
    ]
    assert_rows(
        readings.sensor_reading_outliers(
            spark, write_inputs(tmp_path, failure_history=rows)
        ),
        [("1", None, "temperature", reading(16.01), reading(10), reading(1))],
    )


def test_stuck_run_requires_five_distinct_timestamps(spark, tmp_path):
    vibrations = [2, 2, 2, 2, 3, 2, 2, 0, 2, 2, 2]
    rows = [
        make_record(MONDAY + timedelta(n), vibration=value)
        for n, value in enumerate(vibrations)
    ]
    assert_rows(
        readings.stuck_sensor_runs(
            spark, write_inputs(tmp_path, failure_history=rows * 2)
        ),
        [
            (
                "1",
                MONDAY + timedelta(5),
                MONDAY + timedelta(10),
                5,
                reading(1),
                reading(2),
            )
        ],
    )


def test_trend_slopes_are_per_day_and_require_ten_rows_across_two_days(spark, tmp_path):
    samples = [(MONDAY + timedelta(hours=12 * n), n + 1) for n in range(10)]
    rows = [make_record(time, "opposed", "ERROR", n, -3 * n) for time, n in samples]
    rows += [make_record(time, "steady", "ERROR", n, 7) for time, n in samples]
    rows += [make_record(time, "too few", "ERROR", n, n) for time, n in samples[1:]]
    rows += [make_record(MONDAY, "one day", "ERROR", n, n) for _, n in samples]
    assert_rows(
        readings.sensor_reading_trends(
            spark, write_inputs(tmp_path, failure_history=rows)
        ),
        [("opposed", 10, 2.0, -6.0, -1.0), ("steady", 10, 2.0, 0.0, None)],
    )


def test_individually_normal_readings_can_form_joint_anomaly(spark, tmp_path):
    # Both readings have mean 10 and stddev 1, with correlation r = 13/15. Points that deviate in
    # opposite directions have a squared Mahalanobis distance of 2 / (1 - r) = 15.
    points = [(9, 9), (11, 11)] * 14 + [(9, 11), (11, 9)]
    rows = [make_record(None, "1", "ERROR", *point) for point in points]
    rows += [make_record(None, "too few", "ERROR", *point) for point in points[:-1]]
    assert_rows(
        readings.joint_reading_anomalies(
            spark, write_inputs(tmp_path, failure_history=rows)
        ),
        [("1", None, *map(reading, point), 15.0) for point in points[-2:]],
    )
