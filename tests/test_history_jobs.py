"""Tests for the history rewrite and data profiling jobs against hand-computed expected results."""

import math

import pytest

from faultmart.plans import history, quality
from tests.builders import day, line, reading, make_record, make_version, write_inputs
from tests.comparison import assert_rows

JUNE, JULY = "2020-06-01", "2020-07-01"
AUGUST = day("2020-08-01")
SEPTEMBER = day("2020-09-01")
RESENT_RECORD = make_record("2020-05-31 23:59:59", run=JUNE)
UNPARSEABLE_RECORD = make_record(None, None, None, None, None, run=JULY)
LOAD_TIME_RECORD = make_record(JULY, "01", temperature=0, run=JULY)
FUTURE_RECORD = make_record(
    "2020-07-01 00:00:01", "", "error", vibration=-2.5, run=JULY
)


@pytest.fixture(scope="module")
def stored_dir(tmp_path_factory) -> str:
    rows = [
        make_record(RESENT_RECORD[0], run=JULY),
        RESENT_RECORD,
        RESENT_RECORD,
        UNPARSEABLE_RECORD,
        UNPARSEABLE_RECORD,
        LOAD_TIME_RECORD,
        FUTURE_RECORD,
    ]
    return write_inputs(tmp_path_factory.mktemp("stored"), failure_history=rows)


def test_deduplicate_keeps_earliest_record_and_treats_nulls_as_equal(spark, stored_dir):
    expected = [
        (*RESENT_RECORD, 3),
        (*UNPARSEABLE_RECORD, 2),
        (*LOAD_TIME_RECORD, 1),
        (*FUTURE_RECORD, 1),
    ]
    assert_rows(history.history_deduplicate(spark, stored_dir), expected)


def test_rewrite_by_event_month_preserves_duplicates(spark, stored_dir):
    assert_rows(
        history.history_rewrite_by_event_month(spark, stored_dir),
        [
            (
                "2020-05",
                3,
                2,
                RESENT_RECORD[0],
                RESENT_RECORD[0],
                reading(3),
                reading(3),
            ),
            (
                "2020-07",
                2,
                1,
                LOAD_TIME_RECORD[0],
                FUTURE_RECORD[0],
                reading(1),
                reading(-1.5),
            ),
            ("unknown", 2, 1, None, None, None, None),
        ],
    )


def test_quality_profile_counts_duplicates_only_within_a_run(spark, stored_dir):
    assert_rows(
        quality.silver_quality_profile(spark, stored_dir),
        [(JUNE, 2, 0, 0, 0, 0, 1, 0, 0, 1), (JULY, 5, 2, 1, 3, 3, 2, 2, 1, 1)],
    )


def test_late_arrival_profile_accumulates_monthly_counts_across_deliveries(
    spark, tmp_path
):
    event_times = {
        AUGUST: ["2020-7-31 23:0:0", "2020/07/28", "2020-8-3 0:0:0", "never"]
    }
    event_times[SEPTEMBER] = ["2020-7-1 0:0:0"] * 2
    lines = [(line(time), run) for run in event_times for time in event_times[run]]
    assert_rows(
        quality.late_arrival_profile(spark, write_inputs(tmp_path, failure_log=lines)),
        [
            (day(JULY), AUGUST, 2, 2, 0.5, 2.5, 4),
            (day(JULY), SEPTEMBER, 2, 4, 1.0, 62.0, 62),
            (AUGUST, AUGUST, 1, 1, 1.0, -2.0, -2),
        ],
    )


def test_coverage_audit_assigns_first_matching_status(spark, tmp_path):
    mappings = [
        ("a", "ok"),
        ("a", "shared"),
        ("b", "shared"),
        ("b", "unknown"),
        ("a", "silent"),
    ]
    data_dir = write_inputs(
        tmp_path,
        failure_history=[
            make_record(None, sensor) for sensor in ("ok", "ok", "", "dropped", None)
        ],
        equipment_sensors=[(*pair, SEPTEMBER) for pair in [*mappings, (None, "")]]
        + [("a", "dropped", AUGUST)],
        dim_equipment=[
            make_version("a", "a", JUNE),
            make_version("b", "b", JUNE, JULY),
        ],
    )
    assert_rows(
        quality.sensor_coverage_audit(spark, data_dir),
        [
            ("ok", 2, 1, 1, "ok"),
            ("shared", 0, 2, 1, "shared"),
            ("unknown", 0, 1, 0, "unknown_equipment"),
            ("silent", 0, 1, 1, "silent"),
            ("", 1, 0, 0, "unmapped"),
            ("dropped", 1, 0, 0, "unmapped"),
        ],
    )


def test_reading_on_decile_boundary_falls_in_lower_bin(spark, tmp_path):
    # The baseline has one temperature per bin, so each smoothed proportion is 2/20. Ten readings
    # of 1 give a proportion of 11/20 in the first bin and 1/20 in each of the others.
    readings = {AUGUST: range(1, 11), SEPTEMBER: [1] * 10 + ["err"]}
    data_dir = write_inputs(
        tmp_path,
        failure_history=[
            make_record(None, temperature=n, vibration=0) for n in range(1, 11)
        ],
        failure_log=[
            (line(temperature=n), run) for run in readings for n in readings[run]
        ],
    )
    assert_rows(
        quality.delivery_reading_drift(spark, data_dir),
        [
            (AUGUST, "temperature", 10, 0.0),
            (
                SEPTEMBER,
                "temperature",
                10,
                0.45 * math.log(5.5) + 9 * 0.05 * math.log(2),
            ),
            (AUGUST, "vibration", 10, None),
            (SEPTEMBER, "vibration", 11, None),
        ],
    )


def test_err_reading_is_missing_but_zero_is_valid(spark, tmp_path):
    lines = [
        line(temperature=value, vibration="err")
        for value in ("err", "ERR", "0.00", "0.05")
    ]
    rows = [(text, AUGUST) for text in [*lines, line(sensor="01"), line(sensor="none")]]
    assert_rows(
        quality.err_readings_by_sensor(spark, write_inputs(tmp_path, failure_log=rows)),
        [
            ("1", 4, 1, 4, reading(0.03), None),
            ("01", 1, 0, 0, reading(1.5), reading(-2)),
        ],
    )
