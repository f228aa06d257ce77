"""Tests for the fleet history jobs against hand-computed expected results."""

import pytest

from faultmart.plans import dimension, marts, reliability
from tests.builders import at, day, reading, make_record, make_version, write_inputs
from tests.comparison import assert_rows

AUGUST = day("2020-08-01")
SEPTEMBER = day("2020-09-01")
OCTOBER = day("2020-10-01")
EXPORTED_AT = at("2020-08-01 06:00")


def test_snapshot_diff_compares_exact_names_and_groups_and_ignores_timestamps(
    spark, tmp_path
):
    old = {
        "same": (None, "A"),
        "name": ("a", "A"),
        "group": ("a", "A"),
        "both": ("a", None),
    }
    new = {
        "same": (None, "A"),
        "name": ("A", "A"),
        "group": ("a", "A "),
        "both": (None, "A"),
    }
    old["gone"] = ("g", "G")
    rows = [(key, *values, EXPORTED_AT, AUGUST) for key, values in old.items()]
    rows += [(key, *values, at("2019-01-01"), OCTOBER) for key, values in new.items()]
    rows += [
        (key, name, "N", EXPORTED_AT, OCTOBER)
        for key in ("new", None)
        for name in ("x", "y")
    ]
    assert_rows(
        dimension.equipment_snapshot_diff(
            spark, write_inputs(tmp_path, equipment=rows)
        ),
        [
            (OCTOBER, "name", "renamed", "a", "A", "A", "A"),
            (OCTOBER, "group", "regrouped", "a", "a", "A", "A "),
            (OCTOBER, "both", "both", "a", None, None, "A"),
            (OCTOBER, "gone", "removed", "g", None, "G", None),
            (OCTOBER, "new", "added", None, "y", None, "N"),
        ],
    )


def test_sensor_reassigned_to_original_equipment_has_three_assignments(spark, tmp_path):
    rows = [
        ("a", "1", AUGUST),
        ("b", "1", SEPTEMBER),
        ("a", "1", OCTOBER),
        (None, "1", AUGUST),
    ]
    rows += [("a", "2", SEPTEMBER), ("a", "2", SEPTEMBER), ("a", "2", OCTOBER)]
    assert_rows(
        dimension.sensor_assignment_history(
            spark, write_inputs(tmp_path, equipment_sensors=rows)
        ),
        [
            ("1", "a", AUGUST, SEPTEMBER, False, 1),
            ("1", "b", SEPTEMBER, OCTOBER, False, 1),
            ("1", "a", OCTOBER, None, True, 1),
            ("2", "a", SEPTEMBER, None, True, 2),
        ],
    )


@pytest.fixture(scope="module")
def moved_dir(tmp_path_factory) -> str:
    """Equipment `a` changes group on April 1 at 00:00 and has failures on every window boundary."""
    times = [
        "03-01 23:59:59",
        "03-02",
        "03-31 23:59:59",
        "04-01",
        "04-01",
        "04-30 23:00",
        "05-01",
    ]
    return write_inputs(
        tmp_path_factory.mktemp("moved"),
        failure_history=[make_record(f"2020-{time}") for time in times]
        + [make_record(None)],
        equipment_sensors=[("a", "1", AUGUST)],
        dim_equipment=[
            make_version("a1", "a", "2020-01-01", "2020-04-01"),
            make_version("a2", "a", "2020-04-01", group=None),
            make_version("b1", "b", "2020-01-01", "2020-05-31"),
        ],
        repairs=[
            (1, "a", at("2020-04-01"), at("2020-04-01"), "filter"),
            (2, "a", at("2020-03-02"), at("2020-04-01 00:00:01"), None),
            (3, "unknown", at("2020-04-01"), at("2020-04-02"), "seal"),
            (4, "a", at("2020-04-02"), at("2020-04-01"), "ends too early"),
            (5, "a", at("2020-04-01"), None, "still open"),
            (6, None, at("2020-04-01"), at("2020-04-02"), "no equipment"),
        ],
    )


def test_monthly_failure_rate_uses_group_at_month_end(spark, moved_dir):
    assert_rows(
        dimension.group_monthly_failure_rate(spark, moved_dir),
        [
            (day("2020-03-01"), "A", 2, 1, 3, 1.5),
            (day("2020-04-01"), "A", 1, 0, 0, 0.0),
            (day("2020-04-01"), None, 1, 1, 3, 3.0),
            (day("2020-05-01"), None, 1, 1, 1, 1.0),
        ],
    )


def test_group_move_windows_include_start_and_exclude_end(spark, moved_dir):
    impact = dimension.group_move_impact(spark, moved_dir)
    assert_rows(impact, [("a2", "a", at("2020-04-01"), "A", None, 2, 3)])


def test_repair_effect_includes_only_completed_repairs(spark, moved_dir):
    assert_rows(
        reliability.repair_effect(spark, moved_dir).drop(
            "equipment_id", "started_at", "ended_at"
        ),
        [
            (1, "filter", 2, 0, 3, 1.5),
            (2, None, 1, 4, 2, 2.0),
            (3, "seal", 0, 0, 0, None),
        ],
    )


def test_repeat_repair_window_is_30_days_inclusive(spark, tmp_path):
    entries = [
        ("a", "2020-04-01", "seal"),
        ("a", "2020-04-01", "seal"),
        ("a", "2020-05-01", " SEAL "),
        ("a", "2020-05-31 12:00", "seal"),
        ("b", "2020-04-02", "seal"),
        ("a", "2020-04-02", "filter"),
        ("a", "2020-04-03", " "),
        (None, "2020-04-03", "seal"),
    ]
    repairs = [
        (n, key, at(start), None, part) for n, (key, start, part) in enumerate(entries)
    ]
    assert_rows(
        reliability.repeat_repairs_by_part(
            spark, write_inputs(tmp_path, repairs=repairs)
        ),
        [("seal", 2, 4, 1, 0.25, 30.25), ("filter", 1, 1, 0, 0.0, None)],
    )


def test_mart_uses_sensor_assignment_as_of_event_date(spark, tmp_path):
    expected = {
        "2020-06-30": None,
        "2020-07-01": "a",
        "2020-07-31": "a",
        "2020-08-01": "b",
    }
    expected |= {"2020-09-01": None}
    data_dir = write_inputs(
        tmp_path,
        failure_history=[make_record(f"{date} 23:59") for date in expected]
        + [make_record(None)],
        sensor_list_history=[("a", "1", day("2020-07-01"))] * 2,
        equipment_sensors=[("b", "1", AUGUST), ("b", "another sensor", SEPTEMBER)],
        dim_equipment=[make_version(key, key, "2020-01-01") for key in "ab"],
    )
    mart = marts.mart_by_assignment_at_event_time(spark, data_dir)
    assert_rows(
        mart.selectExpr(
            "string(created_at_dt)", "equipment_id", "count", "avg_vibration"
        ),
        [(*row, 1, reading(1)) for row in [*expected.items(), (None, None)]],
    )


def test_restatement_lists_renamed_and_new_equipment(spark, tmp_path):
    names = {"renamed": "fan", "unchanged": "pump", "new": "pump"}
    data_dir = write_inputs(
        tmp_path,
        failure_history=[
            make_record("2020-01-01", key) for key in [*names, "renamed", "unlisted"]
        ],
        equipment_sensors=[(key, key, AUGUST) for key in names],
        dim_equipment=[
            make_version(key, key, "2020-01-01") for key in ("renamed", "unchanged")
        ],
        equipment=[
            (key, name, "A", EXPORTED_AT, AUGUST) for key, name in names.items()
        ],
    )
    assert_rows(
        marts.mart_restatement(spark, data_dir),
        [
            ("renamed", "pump", "A", 2, 0),
            ("renamed", "fan", "A", 0, 2),
            ("new", "pump", "A", 0, 1),
            (None, None, None, 2, 1),
        ],
    )
