"""Boundary and brute-force reference tests for episodes, warnings, co-failures and cascades."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from faultmart.analytics import cascades, cofailure, escalation, incidents, patterns
from faultmart.sources.inputs import Inputs
from tests.builders import at, day, history, pairs, reading, make_record
from tests.comparison import assert_rows, collect_rows, fetch_sql_rows

START = at("2020-02-28 23:55")
TICK = timedelta(microseconds=1)


def after_start(**elapsed: float):
    return START + timedelta(**elapsed)


def test_episode_ends_only_when_gap_exceeds_ten_minutes(spark):
    last_error_time = after_start(minutes=30) + TICK
    rows = [
        make_record(START, temperature=-5, vibration=-9),
        make_record(after_start(minutes=10), temperature=0, vibration=3),
        make_record(after_start(minutes=20), temperature=None),
        make_record(after_start(minutes=25), level="WARNING"),
        make_record(last_error_time, temperature=0, vibration=None),
    ]
    assert_rows(
        incidents.sensor_episodes(history(spark, rows)),
        [
            ("1", START, after_start(minutes=20), 3, reading(-5), reading(9)),
            ("1", last_error_time, last_error_time, 1, None, None),
        ],
    )


def test_time_between_failures_combines_all_sensors_per_equipment(spark):
    sensor_by_hour = {0: "1", 0.5: "2", 1.5: "1", 4.5: "2"}
    rows = [
        make_record(after_start(hours=n), sensor)
        for n, sensor in sensor_by_hour.items()
    ] + [make_record(START, "3")]
    equipment_sensors = pairs(spark, ("a", "1"), ("a", "2"), ("b", "3"))
    assert_rows(
        incidents.time_between_failures(history(spark, rows * 2), equipment_sensors),
        [("a", 3, 2.0, 2.0, 3.0), ("b", 1, None, None, None)],
    )


def test_incident_spanning_month_boundary_is_split_across_months(spark):
    rows = [
        make_record("2020-02-29 23:45"),
        make_record("2020-03-01 00:15"),
        make_record("2020-03-01 00:30"),
    ]
    assert_rows(
        incidents.monthly_availability(history(spark, rows), pairs(spark, ("a", "1"))),
        [
            ("a", day("2020-02-01"), 1, 0.25, 1 - 0.25 / (29 * 24)),
            ("a", day("2020-03-01"), 1, 0.5, 1 - 0.5 / (31 * 24)),
        ],
    )


def test_months_between_incidents_have_full_availability(spark):
    rows = [
        make_record("2019-11-30 12:00"),
        make_record("2020-02-01 00:00"),
        make_record("2020-02-01 00:30"),
    ]
    assert_rows(
        incidents.monthly_availability(history(spark, rows), pairs(spark, ("a", "1"))),
        [
            ("a", day("2019-11-01"), 1, 0.0, 1.0),
            ("a", day("2019-12-01"), 0, 0.0, 1.0),
            ("a", day("2020-01-01"), 0, 0.0, 1.0),
            ("a", day("2020-02-01"), 1, 0.5, 1 - 0.5 / (29 * 24)),
        ],
    )


def test_warning_matches_strictly_later_errors_within_48_hours(spark):
    error_times = {
        "same time": START,
        "in time": after_start(hours=48),
        "too late": after_start(hours=48) + TICK,
    }
    rows = [make_record(time, sensor) for sensor, time in error_times.items()]
    records = history(
        spark,
        rows + [make_record(START, sensor, "WARNING") for sensor in error_times] * 2,
    )
    assert_rows(
        escalation.escalation_rates(records).drop("escalation_rate"),
        [
            ("same time", 1, 0, None),
            ("in time", 1, 1, 48 * 3600.0),
            ("too late", 1, 0, None),
        ],
    )
    matched_errors = escalation.find_errors_after_warnings(
        escalation.explode_signals_by_day(escalation.extract_signals(records))
    )
    assert_rows(matched_errors, [("in time", after_start(hours=48), 1, START)])


def test_all_warnings_in_subsecond_burst_match_next_error(spark):
    rows = [make_record(START + n * TICK, "flooding", "WARNING") for n in range(3000)]
    records = history(spark, [*rows, make_record(START + 3000 * TICK, "flooding")])
    assert_rows(
        escalation.escalation_rates(records), [("flooding", 3000, 3000, 1.0, 1500.5e-6)]
    )


def test_daily_count_at_threshold_is_not_flagged_as_spike(spark):
    # Alternating daily counts of 4 and 8 have mean 6 and stddev 2, so the threshold is 12.
    rows = [
        make_record(after_start(days=day_offset), sensor)
        for sensor, last_count in (("on", 12), ("above", 13))
        for day_offset, failures in enumerate([4, 8] * 14 + [last_count])
        for _ in range(failures)
    ]
    spikes = patterns.detect_spikes(
        history(spark, rows), pairs(spark, ("a", "on"), ("b", "above"))
    )
    assert_rows(spikes, [("b", after_start(days=28).date(), 13, 6.0, 2.0)])


@pytest.mark.parametrize("sensors", [6, 120], ids=["few sensors", "crowded slots"])
def test_cofailure_pairs_match_brute_force(spark, sensors):
    rng = Random(1)
    sizes = [2, 3, 4, 6, 9, 25, 38]
    slots = {
        str(n): set(rng.sample(range(40), sizes[-n % len(sizes)]))
        for n in range(sensors)
    }
    rows = [
        make_record(after_start(minutes=5 * n), sensor)
        for sensor in slots
        for n in slots[sensor]
    ]
    equipment_sensors = pairs(
        spark, *(("a", sensor) for sensor in slots), ("b", "1"), ("b", "2")
    )
    expected = [
        (
            a,
            b,
            shared_count,
            len(slots[a]),
            len(slots[b]),
            shared_count / len(slots[a] | slots[b]),
        )
        for a, b in combinations(sorted(slots), 2)
        if (shared_count := len(slots[a] & slots[b])) >= 3
    ]
    assert_rows(
        cofailure.find_cofailing_pairs(
            history(spark, rows * 2), equipment_sensors, block_size=16
        ),
        expected,
    )


@pytest.mark.parametrize("slots", [199, 201])
def test_always_cofailing_pairs_are_counted_once_per_slot(spark, slots):
    records = spark.range(200 * slots).selectExpr(
        "string(id % 200) AS sensor_id",
        "'ERROR' AS log_level",
        "timestampadd(MINUTE, 5 * (id DIV 200), TIMESTAMP_NTZ '2020-01-01') AS created_at_dt",
    )
    result = cofailure.find_cofailing_pairs(
        records, pairs(spark, *(("a", str(n)) for n in range(200)))
    )
    assert_rows(
        result.groupBy("shared_slots", "similarity").count(),
        [(slots, 1.0, 200 * 199 // 2)],
    )


def solve_reference_ranks(data_dir: str) -> dict[str, tuple]:
    """Enumerate all lead-lag sensor pairs and solve the PageRank linear system directly."""
    onsets_sql = """
        WITH {{equipment_errors}}
        SELECT equipment_id, date_trunc('hour', created_at_dt), sensor_id, min(created_at_dt)
        FROM equipment_errors GROUP BY ALL
    """
    hourly_onsets = defaultdict(dict)
    for equipment, hour, sensor, time in fetch_sql_rows(onsets_sql, data_dir):
        hourly_onsets[equipment, hour][sensor] = time
    lead_counts = Counter(
        (a, b)
        for onsets in hourly_onsets.values()
        for a, b in permutations(onsets, 2)
        if timedelta(0) < onsets[b] - onsets[a] <= timedelta(seconds=120)
    )
    sensors = sorted({sensor for pair in lead_counts for sensor in pair})
    weights = np.array([[lead_counts[a, b] for b in sensors] for a in sensors])
    damped_transitions = 0.85 * weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(sensors)) - damped_transitions, np.full(len(sensors), 0.15)
    )
    return {
        sensor: (
            weights[n].sum(),
            weights[:, n].sum(),
            pytest.approx(scores[n], rel=1e-8),
        )
        for n, sensor in enumerate(sensors)
    }


@pytest.mark.parametrize(
    ("data", "task_limit"),
    [("medium_dir", 10**6), ("awkward_dir", 10**6), ("medium_dir", 0)],
)
def test_cascade_scores_match_reference_solution(spark, request, data, task_limit):
    inputs = Inputs(spark, request.getfixturevalue(data))
    ranks = collect_rows(
        cascades.rank_cascade_origins(
            inputs.history, inputs.pairs, task_limit=task_limit
        )
    )
    assert {row[0]: row[1:] for row in ranks} == solve_reference_ranks(inputs.folder)


def test_cascades_exceeding_task_limit_get_same_scores(spark):
    offset_seconds = {"1": 0, "2": 0, "3": 60, "4": 120, "5": 180, "6": 0, "7": 1}
    rows = [
        make_record(after_start(seconds=n), sensor)
        for sensor, n in offset_seconds.items()
    ]
    # Two sensors lead each other, forming a cycle that also propagates score to other sensors.
    cycle_rows = [
        make_record(after_start(hours=hour, seconds=position), sensor)
        for hour, sensors in enumerate(["58", "85", "38", "48"], start=1)
        for position, sensor in enumerate(sensors)
    ]
    records = history(spark, rows + cycle_rows)
    equipment_sensors = pairs(
        spark,
        *(("small" if sensor in "67" else "large", sensor) for sensor in "12345678"),
    )
    expected = collect_rows(cascades.rank_cascade_origins(records, equipment_sensors))
    assert_rows(
        cascades.rank_cascade_origins(records, equipment_sensors, task_limit=2),
        expected,
    )
