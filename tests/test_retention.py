"""Tests for how much data retention scans and how it handles edge-case records."""

from functools import partial

import pytest

from faultmart import retention
from faultmart.sources.lakehouse import Lakehouse
from tests.builders import day, history, reading, make_record
from tests.comparison import assert_rows, count_rows_read

AUGUST, SEPTEMBER = "2020-08-01", "2020-09-01"
OLD, CUTOFF = "2019-12-31", day("2020-01-01")


def make_lakehouse(spark, records: list[tuple]) -> Lakehouse:
    lake = Lakehouse(spark)
    lake.records.replace(history(spark, records).coalesce(1))
    return lake


def test_partition_without_expired_records_is_read_once_and_not_rewritten(
    spark, tmp_path
):
    recent_rows = [make_record("2020-08-15", run=SEPTEMBER)] * 1000
    lake = make_lakehouse(spark, recent_rows)
    files_before = lake.records.read([SEPTEMBER]).inputFiles()
    for late_count in (1, 1, 0):
        lake.records.append(history(spark, [make_record(OLD, run=AUGUST)] * late_count))
        rows_read = count_rows_read(
            spark, partial(retention.apply_retention, lake, CUTOFF), tmp_path
        )
        assert rows_read < 1.1 * len(recent_rows)
    assert lake.records.read([SEPTEMBER]).inputFiles() == files_before
    assert lake.archive.versions.latest().number == 2
    assert_rows(lake.archive.read().select("records"), [(2,)])


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_null_empty_and_duplicate_records_are_archived_or_retained(request, session):
    expired_rows = [
        make_record(OLD, None, None, None, None, AUGUST),
        make_record(OLD, "", "", 0, None, SEPTEMBER),
    ]
    retained_rows = [
        make_record(None, None, None, run=AUGUST),
        make_record(str(CUTOFF), "", run=AUGUST),
    ] * 2
    lake = make_lakehouse(
        request.getfixturevalue(session), expired_rows * 2 + retained_rows
    )
    archived_totals = [
        (None, None, day(OLD), 2, 0, 0, None, None),
        ("", "", day(OLD), 2, 2, 0, reading(0), None),
    ]
    for _ in range(2):
        retention.apply_retention(lake, CUTOFF)
        assert_rows(lake.archive.read(), archived_totals)
        assert_rows(lake.records.read(), retained_rows)


def test_expired_record_with_null_or_empty_partition_is_archived(spark):
    lake = make_lakehouse(
        spark, [(*make_record(OLD)[:-1], partition) for partition in (None, "")]
    )
    retention.apply_retention(lake, CUTOFF)
    assert_rows(lake.archive.read().select("records"), [(2,)])


def test_file_listing_preserves_exact_partition_values(spark):
    assert_rows(Lakehouse(spark).records.files(), [])
    for partitions in (["007", "7"], ["late: 5%/a"]):
        table = make_lakehouse(
            spark, [(*make_record(OLD)[:-1], value) for value in partitions]
        ).records
        expected_files = (
            table.read().select("partition", "_metadata.file_name").collect()
        )
        assert sorted(partition for partition, _ in expected_files) == partitions
        assert_rows(table.files(), expected_files)
