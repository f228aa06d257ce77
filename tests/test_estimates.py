"""Tests for approximate aggregations against exact results."""

import math
from collections import Counter

import pytest

from faultmart.analytics.estimates import (
    daily_summaries,
    failing_sensors_between,
    find_heavy_hitter_sensors,
    monthly_percentiles,
)
from faultmart.plans import estimates
from tests.builders import day, history, reading, make_record
from tests.comparison import collect_rows, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_sensor_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        WITH days AS (
            SELECT created_at_dt::DATE AS day, sensor_id, count(*) AS records
            FROM failure_history WHERE sensor_id <> '' AND day IS NOT NULL GROUP BY ALL
        )
        SELECT day, sum(records), count(*),
            (SELECT count(DISTINCT sensor_id) FROM days WHERE day BETWEEN d.day - 27 AND d.day)
        FROM days d GROUP BY day ORDER BY day
    """
    result = estimates.approx_rolling_failing_sensors(spark, data_dir).orderBy("day")
    expected = [
        (d, n, approx_count(daily), approx_count(rolling))
        for d, n, daily, rolling in fetch_sql_rows(exact_sql, data_dir)
    ]
    assert collect_rows(result) == expected


def test_daily_sketches_have_bounded_size_and_support_range_queries(spark):
    records_df = spark.range(900_000).selectExpr(
        "string(id % 400000) AS sensor_id",
        "timestampadd(DAY, id DIV 300000, TIMESTAMP_NTZ '2020-01-01') AS created_at_dt",
    )
    summaries_df = daily_summaries(records_df)
    assert all(len(sketch) < 40_000 for *_, sketch in collect_rows(summaries_df))
    last_two_days_df = failing_sensors_between(
        summaries_df, day("2020-01-02"), day("2020-01-09")
    )
    assert collect_rows(last_two_days_df) == [(600_000, approx_count(400_000))]


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """
        WITH {{readings}}
        SELECT date_trunc('month', created_at_dt)::DATE, measure, list(reading ORDER BY reading)
        FROM readings WHERE created_at_dt IS NOT NULL GROUP BY ALL
    """
    sorted_readings = {row[:2]: row[2] for row in fetch_sql_rows(exact_sql, data_dir)}
    result = collect_rows(estimates.approx_reading_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (*k, len(v)) for k, v in sorted_readings.items()
    )
    for month, measure, n, *percentiles in result:
        readings = sorted_readings[month, measure]
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            assert (
                readings[min_rank - 1]
                <= estimate
                <= readings[math.ceil((quantile + 0.005) * n) - 1]
            )


def test_percentiles_preserve_decimal_precision_for_large_readings(spark):
    large_readings = [
        reading(f"1234567890123456.{hundredths}") for hundredths in (71, 72, 73, 74, 75)
    ]
    rows = [
        make_record("2020-01-01", temperature=value, vibration=None)
        for value in large_readings
    ]
    result = monthly_percentiles(history(spark, rows)).select("p50", "p90", "p99")
    assert collect_rows(result) == [
        (large_readings[2], large_readings[4], large_readings[4])
    ]


def assert_heavy_hitters_found(
    actual: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    totals = Counter()
    for (run_date, _), count in exact_counts.items():
        totals[run_date] += count
    heavy_hitters = {
        key for key, count in exact_counts.items() if count * 1000 >= totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for run_date, sensor_id, estimate, total in actual:
        assert total == totals[run_date]
        assert exact_counts[run_date, sensor_id] * 2000 >= total
        assert abs(estimate - exact_counts[run_date, sensor_id]) * 4000 <= total


def test_finds_heavy_hitter_sensors_per_run_date(spark, data_dir):
    exact_sql = """
        WITH {{parsed_log}}
        SELECT run_date, sensor_id, count(*) FROM parsed_log WHERE sensor_id <> '' GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2] for row in fetch_sql_rows(exact_sql, data_dir)}
    assert_heavy_hitters_found(
        collect_rows(estimates.approx_flooding_sensors(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sensor_id_expr = (
        "string(CASE WHEN id % 1000 < 50 THEN id % 1000 ELSE id END) AS sensor_id"
    )
    records_df = spark.range(400_000, numPartitions=4).selectExpr(
        "'one' AS run_date", sensor_id_expr
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_rows(records_df.groupBy(records_df.columns).count())
    }
    assert_heavy_hitters_found(
        collect_rows(find_heavy_hitter_sensors(records_df)), exact_counts
    )
