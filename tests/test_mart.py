"""Tests for the failure mart and its reports."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from faultmart.analytics import reports
from faultmart.live_tables import live_table
from faultmart.operators import mart
from faultmart.operators.attribution import resolve_sensor_owners
from faultmart.operators.point_in_time import (
    build_failure_mart_as_of,
    aggregate_by_version,
)
from faultmart.plans import reports as report_jobs
from faultmart.schemas import DIMENSION, MART
from faultmart.sources import appended
from faultmart.sources.catalog import create_database
from faultmart.sources.inputs import Inputs
from faultmart.sources.scratch import materialize
from tests.builders import (
    at,
    day,
    make_df,
    history,
    pairs,
    reading,
    make_record,
    make_version,
)
from tests.comparison import assert_rows, get_physical_plan, collect_rows

DAY = "2020-03-01"


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def whole_mart(inputs):
    return materialize(
        mart.build_failure_mart(inputs.history, inputs.pairs, inputs.dimension)
    )


def test_record_is_counted_once_per_match_or_once_if_unmatched(spark):
    sensors = ("own", "shared", "unknown equipment", "unlisted", None)
    equipment_sensors = pairs(
        spark,
        ("1", "own"),
        ("1", "shared"),
        ("2", "shared"),
        ("8", "unknown equipment"),
        ("9", "unknown equipment"),
    )
    dimension = [
        make_version("a", "1", "2020-01-01", "2020-02-01", name="old"),
        make_version("b", "1", "2020-02-01"),
        make_version("c", "2", "2020-01-01", name="fan"),
    ]
    records = history(spark, [make_record(DAY, sensor) for sensor in sensors])
    result = mart.build_failure_mart(
        records, equipment_sensors, make_df(spark, DIMENSION, dimension)
    )
    assert result.dtypes == make_df(spark, MART, []).dtypes
    assert_rows(
        result.select("sensor_id", "equipment_id", "equipment_name", "count"),
        [
            ("own", "1", "pump", 1),
            ("shared", "1", "pump", 1),
            ("shared", "2", "fan", 1),
            ("unknown equipment", None, None, 2),
            ("unlisted", None, None, 1),
            (None, None, None, 0),
        ],
    )


def test_means_round_half_away_from_zero_without_double_rounding(spark):
    max_decimal = "9999999999999999.99"
    temperatures = {
        "up": ([0.01, 0.02], 0.02),
        "down": ([-0.01, -0.02], -0.02),
        "zeros count": ([0, 3, None], 1.5),
        "no readings": ([None], None),
        "widest": ([max_decimal] * 20, max_decimal),
        "just below half": ([0.01] * 10_000 + [0] * 10_001, 0),
    }
    rows = [
        make_record(DAY, sensor, temperature=value)
        for sensor, (values, _) in temperatures.items()
        for value in values
    ]
    result = mart.build_failure_mart(
        history(spark, rows), pairs(spark), make_df(spark, DIMENSION, [])
    )
    expected = [(sensor, reading(mean)) for sensor, (_, mean) in temperatures.items()]
    assert_rows(result.select("sensor_id", "avg_temperature"), expected)


def test_year_filter_is_applied_and_pushed_down(inputs, whole_mart):
    result = mart.build_failure_mart(
        inputs.history, inputs.pairs, inputs.dimension, years=[2018, 2020]
    )
    assert "GreaterThanOrEqual(created_at_dt,2018-01-01" in get_physical_plan(result)
    assert_rows(
        result, collect_rows(whole_mart.filter("year(created_at_dt) IN (2018, 2020)"))
    )


def test_incremental_mart_matches_full_build(spark, inputs, whole_mart, tmp_path):
    running_mart = live_table(spark, str(tmp_path), "running_failure_mart")
    owners = resolve_sensor_owners(inputs.pairs, inputs.dimension)
    is_early = F.col("partition") < "2020-04-01"
    for label, predicate in (
        ("late", ~is_early),
        ("early", is_early),
        ("late", ~is_early),
    ):
        running_mart.append(
            mart.with_means(
                mart.aggregate_by_mart_key(inputs.history.filter(predicate), owners)
            ),
            label,
        )
    assert_rows(running_mart.read().select(MART.names), collect_rows(whole_mart))
    running_mart.compact()
    assert_rows(running_mart.read().select(MART.names), collect_rows(whole_mart))


@pytest.mark.parametrize("name", ["running_failure_mart", "live_failure_mart"])
def test_stored_mart_aggregation_limits_rows_per_task(
    spark, tmp_path, database, monkeypatch, name
):
    monkeypatch.setattr(appended, "ROWS_PER_TASK", 100)
    records = history(spark, [make_record(DAY, str(sensor)) for sensor in range(1000)])
    owners = resolve_sensor_owners(pairs(spark), make_df(spark, DIMENSION, []))
    create_database(spark, database, str(tmp_path / "database"))
    stored_mart = live_table(spark, str(tmp_path), name, database)
    for label in ("first", "second"):
        stored_mart.append(
            mart.with_means(mart.aggregate_by_mart_key(records, owners)), label
        )
    stored_mart.register()
    for df in (stored_mart.read(), spark.table(stored_mart.entry.name)):
        rows = collect_rows(df.select("count", F.spark_partition_id()))
        assert [count for count, _ in rows] == [2] * 1000
        assert max(Counter(partition_id for _, partition_id in rows).values()) < 100


@pytest.mark.parametrize(
    "limit", [128, 6], ids=["short histories", "some long histories"]
)
def test_as_of_mart_uses_latest_version_valid_at_event_time(spark, limit):
    rng = Random(1)
    times = [
        at("1969-12-25") + timedelta(hours=7, microseconds=1) * step
        for step in range(40)
    ]
    periods = [
        (f"{rng.getrandbits(32):08x}", str(i % 10), *rng.sample(times, 2))
        for i in range(158)
    ]
    ids = [str(i) for i in range(10)]

    def get_version_key_as_of(equipment: str, time) -> str | None:
        valid_versions = [
            (start, key)
            for key, equipment_id, start, end in periods
            if equipment_id == equipment and start <= time < end
        ]
        return max(valid_versions)[1] if valid_versions else None

    # Use the timestamp as the log level so that no two records aggregate into the same mart row.
    records = history(
        spark,
        [make_record(time, sensor, str(time)) for sensor in ids for time in times],
    )
    dimension = make_df(
        spark, DIMENSION, [make_version(*map(str, period)) for period in periods]
    )
    equipment_sensors = pairs(spark, *((sensor, sensor) for sensor in ids))
    result = build_failure_mart_as_of(
        records, equipment_sensors, dimension, history_limit=limit
    )
    assert_rows(
        result.select("sensor_id", "log_level", "equipment_sk", "count"),
        [
            (sensor, str(time), get_version_key_as_of(sensor, time), 1)
            for sensor in ids
            for time in times
        ],
    )


def test_daily_preaggregation_is_skipped_only_when_records_span_equipment_versions(
    spark,
):
    days = [at("2020-01-01") + timedelta(n) for n in range(201)]
    change_hours = {"before all records": 3, "among them": 12}
    versions = [
        make_version(
            f"{equipment} {start}",
            equipment,
            *(str(bound + timedelta(hours=hour)) for bound in (start, stop)),
        )
        for equipment, hour in change_hours.items()
        for start, stop in pairwise(days)
    ]
    rows = [
        make_record(start + timedelta(hours=hour), equipment)
        for equipment in change_hours
        for start in days[:-1]
        for hour in range(8, 18)
    ]
    equipment_sensors = pairs(
        spark, *((equipment, equipment) for equipment in change_hours)
    )
    totals = aggregate_by_version(
        history(spark, rows),
        equipment_sensors,
        make_df(spark, DIMENSION, versions),
        128,
    )
    assert "Window" not in get_physical_plan(totals)
    assert_rows(
        totals.groupBy("sensor_id").count(),
        list(zip(change_hours, (200, 2000), strict=True)),
    )


@pytest.mark.parametrize(
    ("report", "job"),
    [
        (reports.by_level, report_jobs.failures_by_level),
        (reports.by_equipment, report_jobs.failures_by_equipment),
        (reports.by_group, report_jobs.failures_by_group),
        (reports.per_sensor_by_group, report_jobs.failures_per_sensor_by_group),
        (reports.top_sensors, report_jobs.top_failing_sensors),
        (reports.sensor_ranks, report_jobs.sensor_rank_by_equipment),
        (reports.average_per_period, report_jobs.group_average_per_period),
        (reports.summary_cube, report_jobs.failure_summary_cube),
    ],
)
def test_report_on_full_mart_matches_optimized_job(
    spark, inputs, whole_mart, report, job
):
    job_result = job(spark, inputs.folder)
    assert "temperature" not in get_physical_plan(job_result)
    assert_rows(report(whole_mart), collect_rows(job_result))


def make_mart(spark, failure_counts: dict):
    rows = [
        ("1", sensor, "ERROR", day(DAY), name, "A", count, None, None)
        for (name, sensor), count in failure_counts.items()
    ]
    return make_df(spark, MART, rows)


def test_tied_equipment_gets_same_rank(spark):
    mart_df = make_mart(
        spark, {("a", "1"): 1, ("b", "2"): 5, (None, "3"): 5, ("c", "4"): 9}
    )
    ranking = reports.by_equipment(mart_df).select("failures", "position")
    assert collect_rows(ranking) == [(9, 1), (5, 2), (5, 2), (1, 4)]


def test_top_sensors_break_ties_and_avoid_full_sort(spark):
    mart_df = make_mart(
        spark, {("a", "9"): 5, ("a", None): 5, (None, "10"): 5, ("a", "10"): 5}
    )
    top = reports.top_sensors(mart_df, limit=3)
    assert "TakeOrderedAndProject" in get_physical_plan(top)
    expected = [("a", "10", 1), (None, "10", 2), ("a", "9", 3)]
    assert_rows(top.select("equipment_name", "sensor_id", "position"), expected)


def test_sensor_ranks_keep_ties_and_filter_before_shuffle(spark):
    mart_df = make_mart(
        spark, {("a", "1"): 9, ("a", "2"): 5, ("a", "3"): 5, ("a", "4"): 4}
    )
    ranks = reports.sensor_ranks(mart_df, worst=2)
    assert "WindowGroupLimit" in get_physical_plan(ranks)
    assert_rows(
        ranks.select("sensor_id", "sensor_rank"), [("1", 1), ("2", 2), ("3", 2)]
    )
