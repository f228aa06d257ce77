"""Tests for jobs that reuse tables written by earlier calls under the same lakehouse root."""

import pytest

from faultmart import etl, retention
from faultmart.plans import dimension, history, loads, marts
from faultmart.sources.lakehouse import LAYERS, Lakehouse
from faultmart.sources.partitioned import PartitionedTable
from faultmart.sources.versioned import VersionedTable
from tests.builders import (
    at,
    day,
    make_df,
    line,
    reading,
    make_record,
    make_version,
    write_inputs,
)
from tests.comparison import assert_rows, collect_rows

AUGUST, SEPTEMBER, OCTOBER = RUNS = "2020-08-01", "2020-09-01", "2020-10-01"


def make_snapshot(
    equipment: str, name: str, run: str, exported_at: str | None = None
) -> tuple:
    return equipment, name, "A", at(exported_at or run), day(run)


def write_deliveries(data_dir, snapshots: list[tuple]) -> str:
    """Write input tables where equipment 1 and 2 each log two lines per snapshot run."""
    sensor_runs = [
        (sensor, run) for sensor in "12" for run in {row[-1] for row in snapshots}
    ]
    return write_inputs(
        data_dir,
        dim_equipment=[make_version("first", "1", "2020-07-01")],
        equipment=snapshots,
        equipment_sensors=[(sensor, sensor, run) for sensor, run in sensor_runs],
        failure_log=[
            (line(sensor=sensor, vibration=value), run)
            for sensor, run in sensor_runs
            for value in ("err", 4)
        ],
    )


def read_all_tables(lake: Lakehouse) -> list:
    tables = (table for layer in LAYERS for table in lake.tables(layer).values())
    return [
        sorted(collect_rows(table.read().drop("etl_inserted")), key=repr)
        for table in tables
    ]


def stop(*_arguments, **_options):
    raise TimeoutError


def test_deduplication_empties_partition_containing_only_duplicates(spark, tmp_path):
    rows = [make_record("2020-07-04", run=run) for run in (AUGUST, SEPTEMBER)]
    lake = Lakehouse(spark)
    lake.records.replace(make_df(spark, "failure_history", rows))
    data_dir = write_inputs(tmp_path, failure_history=rows)
    assert_rows(
        history.history_deduplicate(spark, data_dir, lake.root), [(*rows[0], 2)]
    )


def test_snapshot_older_than_previously_skipped_snapshot_is_treated_as_late(
    spark, tmp_path
):
    snapshots = [
        make_snapshot("1", "pump", AUGUST),
        make_snapshot("1", "OLD", SEPTEMBER, "2020-07-15"),
    ]
    for row in snapshots:
        data_dir = write_deliveries(tmp_path / row[1], [row])
        result = dimension.dimension_changes_only(
            spark, data_dir, str(tmp_path / "lake")
        )
        assert_rows(result, [make_version("first", "1", "2020-07-01")])


@pytest.mark.parametrize(
    "job", [marts.gold_failure_mart, marts.gold_mart_for_years, marts.mart_restatement]
)
def test_mart_job_requires_explicit_partition_when_root_is_set(
    spark, empty_dir, tmp_path, job
):
    with pytest.raises(ValueError, match="name the partition"):
        job(spark, empty_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_backfill_of_corrected_run_adds_equipment_without_leaking_later_names(
    spark, tmp_path
):
    root = str(tmp_path / "lake")
    august_snapshot = make_snapshot("1", "of August", AUGUST)
    initial_dir = write_deliveries(
        tmp_path / "both",
        [august_snapshot, make_snapshot("1", "of September", SEPTEMBER)],
    )
    loads.etl_backfill_runs(spark, initial_dir, root)
    corrected_dir = write_deliveries(
        tmp_path / "corrected",
        [august_snapshot, make_snapshot("2", "forgotten", AUGUST)],
    )
    mart = loads.etl_backfill_runs(spark, corrected_dir, root)
    assert_rows(
        mart.select("partition", "equipment_name"),
        [
            (AUGUST, "of August"),
            (AUGUST, "forgotten"),
            (SEPTEMBER, "of September"),
            (SEPTEMBER, None),
        ],
    )
    current_versions = Lakehouse(spark, root).dimension.read().filter("current")
    assert_rows(current_versions.select("name"), [("of September",), ("forgotten",)])

    mart = loads.reprocess_from_bronze(spark, "no sources", root, [AUGUST]).filter(
        "sensor_id = '1'"
    )
    assert_rows(
        mart.select("equipment_name", "avg_vibration"),
        [("of August", reading(4)), ("of September", reading(2))],
    )


@pytest.mark.parametrize("bad", [AUGUST, SEPTEMBER])
def test_retrying_interrupted_withdrawal_fully_rolls_back_run(spark, tmp_path, bad):
    valid_snapshots = [
        make_snapshot("1", f"of {run}", run) for run in RUNS if run != bad
    ]
    bad_snapshots = [
        make_snapshot("1", "from the future", bad, "2030-01-01"),
        make_snapshot("2", "phantom", bad),
    ]
    lake = Lakehouse(spark)
    expected_lake = Lakehouse(spark)
    loads.etl_backfill_runs(
        spark,
        write_deliveries(tmp_path / "all", valid_snapshots + bad_snapshots),
        lake.root,
    )
    loads.etl_backfill_runs(
        spark, write_deliveries(tmp_path / "sound", valid_snapshots), expected_lake.root
    )

    def list_unaffected_files() -> set[str]:
        earlier_runs = RUNS[: RUNS.index(bad)]
        other_runs = set(RUNS) - {bad}
        return {
            *lake.mart.read(earlier_runs).inputFiles(),
            *lake.records.read(other_runs).inputFiles(),
        }

    files_before = list_unaffected_files()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(PartitionedTable, "publish", stop)
        etl.withdraw(lake, bad)
    assert lake.dimension.read().filter("name = 'phantom'").count() == 1
    etl.withdraw(lake, bad)
    assert (
        read_all_tables(lake) == read_all_tables(expected_lake)
        and list_unaffected_files() == files_before
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "publish", stop)
        etl.withdraw(lake, bad)
    assert read_all_tables(lake) == read_all_tables(expected_lake)


@pytest.mark.parametrize(
    "stopping", [VersionedTable, PartitionedTable], ids=["archive", "delete"]
)
def test_interrupted_retention_does_not_lose_or_duplicate_records(spark, stopping):
    expired_rows = [
        make_record("2019-12-31 23:59:59", run=run) for run in (AUGUST, SEPTEMBER)
    ]
    late_row = make_record("2019-12-31", vibration=None, run=AUGUST)
    retained_rows = [make_record(time, run=SEPTEMBER) for time in ("2020-01-01", None)]
    lake, cutoff = Lakehouse(spark), day("2020-01-01")
    lake.records.replace(
        make_df(spark, "failure_history", expired_rows + retained_rows)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(stopping, "replace", stop)
        retention.apply_retention(lake, cutoff)
    lake.records.append(make_df(spark, "failure_history", [late_row]))
    archived_totals = ("1", "ERROR", day("2019-12-31"), 3, 3, 2, reading(3), reading(2))
    retained_totals = [
        ("1", "ERROR", event_date, 1, 1, 1, reading(1), reading(1))
        for event_date in (cutoff, None)
    ]
    for _ in range(2):
        assert_rows(
            retention.compute_lifetime_totals(lake), [archived_totals, *retained_totals]
        )
        retention.apply_retention(lake, cutoff)
        assert_rows(lake.archive.read(), [archived_totals])
        assert_rows(lake.records.read(), retained_rows)
