"""Test data quality checks on handcrafted invalid data. The corrupted log lines are synthetic."""

from faultmart.analytics import quality
from faultmart.operators.log_parser import parse_log, recover_records
from faultmart.schemas import DIMENSION
from tests.builders import at, day, make_df, history, line, make_record, make_version
from tests.comparison import assert_rows

AUGUST = day("2020-08-01")
SEPTEMBER = day("2020-09-01")


def test_key_violations_are_detected_per_batch(spark):
    rows = [
        (equipment, name, "A", at("2020-07-31"), run)
        for equipment, names, run in [
            (None, "aa", AUGUST),
            ("conflict", "aab", AUGUST),
            ("repeat", "aa", AUGUST),
            ("sound", "a", AUGUST),
            ("sound", "b", SEPTEMBER),
        ]
        for name in names
    ]
    assert_rows(
        quality.find_key_violations(
            make_df(spark, "equipment", rows), ["equipment_id"]
        ),
        [
            (AUGUST, None, "null_key", 2, 1),
            (AUGUST, "conflict", "conflict", 3, 2),
            (AUGUST, "repeat", "repeat", 2, 1),
        ],
    )


def test_overlap_is_counted_for_each_nested_validity_interval(spark):
    versions = [
        make_version("a", "1", "2020-01-01", "2020-06-01"),
        make_version("b", "1", "2020-02-01", "2020-03-01"),
        make_version("c", "1", "2020-04-01", "2020-04-01"),
        make_version("d", "1", "2020-07-01"),
        make_version("e", "2", "2020-01-01"),
    ]
    audit = quality.check_dimension_integrity(make_df(spark, DIMENSION, versions))
    violations = audit.select(
        "equipment_id", "gaps", "overlaps", "empty_intervals", "sound"
    )
    assert_rows(violations, [("1", 1, 2, 1, False), ("2", 0, 0, 0, True)])


def test_reconciliation_uses_sensor_mapping_from_same_batch(spark):
    lines = [(line(sensor="1"), AUGUST), (line(sensor="2"), AUGUST), ("", AUGUST)]
    equipment_sensors = [("a", "1", AUGUST), ("b", "1", AUGUST), ("a", "2", SEPTEMBER)]
    totals = quality.reconcile(
        parse_log(make_df(spark, "failure_log", lines)),
        make_df(spark, "equipment_sensors", equipment_sensors),
        make_df(
            spark,
            DIMENSION,
            [make_version(equipment, equipment, "2020-01-01") for equipment in "ab"],
        ),
    )
    assert_rows(totals, [(AUGUST, 3, 1, 1, 1, 3, 1)])


def test_duplicates_within_and_across_batches_are_distinguished(spark):
    lines = (
        [("a", AUGUST)] * 3 + [("b", AUGUST)] + [(text, SEPTEMBER) for text in "abbc"]
    )
    assert_rows(
        quality.count_duplicate_lines(make_df(spark, "failure_log", lines)),
        [(AUGUST, AUGUST, 2, 1), (SEPTEMBER, AUGUST, 3, 2)],
    )


def test_late_arriving_records_are_not_flagged_as_clock_skew(spark):
    times = {"late": "2019-01-01", "ahead": "2020-07-04 12:00", "reset": "2015-01-01"}
    rows = [
        make_record(time, sensor, run="2020-07-01") for sensor, time in times.items()
    ]
    assert_rows(
        quality.detect_clock_skew(history(spark, rows)),
        [("ahead", 1, 1, 0, 3, "2020-07-01"), ("reset", 1, 0, 1, None, "2020-07-01")],
    )


def test_only_complete_records_from_rejected_lines_are_recovered(spark):
    lines = [
        line(sensor="1"),
        line(sensor="2") * 2,
        line(sensor="3")[:40] + line(sensor="4"),
    ]
    recovered = recover_records(
        make_df(spark, "failure_log", [(text, AUGUST) for text in lines])
    )
    assert_rows(recovered.select("sensor_id"), [("2",), ("2",), ("4",)])


def test_record_truncated_at_any_offset_is_not_recovered(spark):
    line_to_truncate = line(sensor="1", vibration="-3975.06")
    complete_line = line(sensor="2", vibration="-7.25")
    lines = [
        (line_to_truncate[:length] + complete_line, AUGUST)
        for length in range(1, len(line_to_truncate))
    ]
    recovered = recover_records(make_df(spark, "failure_log", lines))
    assert_rows(recovered.select("sensor_id", "vibration").distinct(), [("2", -7.25)])
