"""Tests for the batch ETL from raw files to the mart, and for its catalog tables."""

import json
import os
from pathlib import Path

import pytest

from faultmart import etl
from faultmart.sources.folders import Folder
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import LAYERS, Lakehouse
from faultmart.sources.versions import VersionLog
from tests.builders import (
    at,
    day,
    make_df,
    line,
    reading,
    make_record,
    write_inputs,
    write_source,
)
from tests.comparison import assert_rows, collect_rows

AUGUST, SEPTEMBER = "2020-08-01", "2020-09-01"


def read_all_tables(lake: Lakehouse) -> dict:
    return {
        (layer, name): sorted(collect_rows(table.read().drop("etl_inserted")), key=repr)
        for layer in LAYERS
        for name, table in lake.tables(layer).items()
    }


def simulate_interrupted_run(
    spark, source: str, target: object = etl, step: str = "publish_gold"
) -> Lakehouse:
    def raise_timeout(*_args, **_kwargs):
        raise TimeoutError

    lake = Lakehouse(spark)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(target, step, raise_timeout)
        etl.run(spark, source, lake.root, None, AUGUST)
    return lake


def list_loaded_files(lake: Lakehouse) -> set[str]:
    tables = (*lake.tables("bronze").values(), lake.records)
    return {file for table in tables for file in table.read().inputFiles()}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def undisturbed(spark, source, tmp_path_factory) -> dict:
    return read_all_tables(
        etl.run(spark, source, str(tmp_path_factory.mktemp("lake")), None, AUGUST)
    )


def test_run_loads_raw_files_into_mart(undisturbed):
    assert [len(rows) for rows in undisturbed.values()] == [2, 3, 5, 2, 5, 3]
    assert set(undisturbed["gold", "equipment_failure_mart"]) == {
        (
            "1",
            "7",
            "ERROR",
            day("2020-07-04"),
            "pump",
            "A",
            3,
            reading(2),
            reading(-2),
            AUGUST,
        ),
        (
            "2",
            "8",
            "WARNING",
            day("2019-12-31"),
            "fan",
            "B",
            1,
            reading(1.5),
            reading(-2),
            AUGUST,
        ),
        (None, None, None, None, None, None, 0, None, None, AUGUST),
    }


def test_run_is_restartable_and_idempotent(spark, source, undisturbed, tmp_path):
    def raise_timeout(*_args, **_kwargs):
        raise TimeoutError

    def run_with_failure_at(target: object, step: str) -> None:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(TimeoutError):
            patch.setattr(target, step, raise_timeout)
            etl.run(spark, source, lake.root, None, AUGUST)

    lake = Lakehouse(spark, str(tmp_path))
    run_with_failure_at(VersionLog, "add")
    assert list((tmp_path / "silver/dim_equipment").glob("*/*.parquet"))
    assert lake.dimension.read().isEmpty()
    run_with_failure_at(etl, "publish_gold")
    assert lake.mart.read().isEmpty()
    for _ in range(2):
        assert (
            read_all_tables(etl.run(spark, source, lake.root, None, AUGUST))
            == undisturbed
        )


@pytest.mark.parametrize(
    "stop", [(VersionLog, "add"), (etl, "publish_gold")], ids=["merge", "gold"]
)
def test_restart_reuses_completed_partitions_but_rerun_overwrites(
    spark, source, undisturbed, stop
):
    lake = simulate_interrupted_run(spark, source, *stop)
    files = list_loaded_files(lake)
    assert (
        read_all_tables(etl.run(spark, source, lake.root, None, AUGUST)) == undisturbed
    )
    assert list_loaded_files(lake) == files
    etl.run(spark, source, lake.root, None, AUGUST)
    assert list_loaded_files(lake).isdisjoint(files)


def test_restart_reruns_step_without_completion_marker(spark, source, undisturbed):
    lake = simulate_interrupted_run(spark, source, Folder, "add_text")
    files = list_loaded_files(lake)
    assert (
        read_all_tables(etl.run(spark, source, lake.root, None, AUGUST)) == undisturbed
    )
    assert files and list_loaded_files(lake).isdisjoint(files)


def test_restart_republishes_partitions_modified_after_interruption(
    spark, source, undisturbed
):
    lake = simulate_interrupted_run(spark, source)
    lake.sensor_lists.empty(AUGUST)
    lake.records.append(
        make_df(spark, "failure_history", [make_record("2020-07-04", run=AUGUST)])
    )
    assert (
        read_all_tables(etl.run(spark, source, lake.root, None, AUGUST)) == undisturbed
    )


@pytest.mark.parametrize(
    ("name", "sensor", "seconds_later"),
    [("log.txt", "9", 1), ("log.txt", "99", 0), ("more lines.txt", "9", 0)],
    ids=["same size", "same time", "added"],
)
def test_restart_picks_up_changed_source_files(
    spark, tmp_path, name, sensor, seconds_later
):
    source = write_source(tmp_path)
    log = tmp_path / "equipment_failure_sensors/log.txt"
    lake = simulate_interrupted_run(spark, source)
    mtime_ns = log.stat().st_mtime_ns + seconds_later * 10**9
    log.with_name(name).write_bytes(
        log.read_bytes().replace(b"[8]", f"[{sensor}]".encode())
    )
    os.utime(log.with_name(name), ns=(mtime_ns, mtime_ns))
    etl.run(spark, source, lake.root, None, AUGUST)
    assert_rows(
        lake.mart.read().filter(f"sensor_id = '{sensor}'").select("count"), [(1,)]
    )


def test_restart_applies_new_export_timestamp(spark, source):
    lake = simulate_interrupted_run(spark, source, VersionLog, "add")
    etl.run(spark, source, lake.root, None, AUGUST, exported_at=at(SEPTEMBER))
    assert_rows(lake.dimension.read().select("valid_from"), [(at(SEPTEMBER),)] * 2)


@pytest.mark.parametrize(
    "lines", [[], ["", line(sensor=""), line()] * 2], ids=["no", "odd"]
)
def test_restart_preserves_null_and_duplicate_ids_and_all_log_lines(
    spark, tmp_path, lines
):
    # The malformed rows are synthetic test data.
    source = write_source(tmp_path)
    equipment = [
        {"equipment_id": equipment_id, "name": None} for equipment_id in (None, 1, 1)
    ]
    Path(source, "equipment/equipment.json").write_text(json.dumps(equipment))
    Path(source, "equipment_sensors/odd.csv").write_text(
        "equipment_id,sensor_id\n,1\n1,1\n1,1\n1,"
    )
    Path(source, "equipment_failure_sensors/log.txt").write_text("\n".join(lines))
    lake = simulate_interrupted_run(spark, source, VersionLog, "add")
    restarted = etl.run(spark, source, lake.root, None, AUGUST)
    fresh = etl.run(spark, source, Lakehouse(spark).root, None, AUGUST)
    assert read_all_tables(restarted) == read_all_tables(fresh)
    assert restarted.records.read().count() == len(lines)


def test_reprocess_rebuilds_only_selected_layers(spark, source, undisturbed, tmp_path):
    lake = etl.run(spark, source, str(tmp_path), None, AUGUST, years=[2019])
    silver_files = lake.records.read().inputFiles()
    assert lake.mart.read().count() == 1
    etl.reprocess(lake, [AUGUST], layers=["gold"])
    assert read_all_tables(lake) == undisturbed
    assert lake.records.read().inputFiles() == silver_files
    with pytest.raises(LookupError, match=SEPTEMBER):
        etl.reprocess(lake, [AUGUST, SEPTEMBER])


def test_catalog_exposes_new_runs_and_preserves_earlier_runs(
    spark, source, tmp_path, database
):
    def query_failure_counts() -> list[tuple]:
        mart = f"{database}.equipment_failure_mart"
        query = (
            f"SELECT partition, equipment_name, sum(count) FROM {mart} WHERE count > 0"
        )
        return collect_rows(spark.sql(f"{query} GROUP BY ALL ORDER BY ALL"))

    root = str(tmp_path / "lake")
    etl.run(spark, source, root, database, AUGUST)
    august_counts = [(AUGUST, "fan", 1), (AUGUST, "pump", 3)]
    assert query_failure_counts() == august_counts

    september_source = write_source(tmp_path / "later")
    renamed = [{"equipment_id": 1, "name": "big pump", "group_name": "A"}]
    Path(september_source, "equipment/equipment.json").write_text(json.dumps(renamed))
    etl.run(spark, september_source, root, database, SEPTEMBER, years=[2020])
    etl.run(spark, source, root, database, AUGUST)
    assert query_failure_counts() == [*august_counts, (SEPTEMBER, "big pump", 3)]
    assert_rows(
        spark.table(f"{database}.dim_equipment").select("name", "current"),
        [("pump", False), ("big pump", True), ("fan", True)],
    )


def test_dropping_and_recreating_layers_preserves_data(
    spark, source, tmp_path, database
):
    def get_row_counts() -> dict[str, int]:
        names = (
            row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        )
        return {name: spark.table(f"{database}.{name}").count() for name in names}

    Lakehouse(spark, str(tmp_path), database).drop_layer("gold")
    lake = etl.run(spark, source, str(tmp_path), database, AUGUST)
    initial_counts = get_row_counts()
    assert len(initial_counts) == 6 and all(initial_counts.values())
    for layer in ("bronze", "gold") * 2:
        lake.drop_layer(layer)
    assert get_row_counts().keys() == {"dim_equipment", "equipment_failure_sensors"}
    for _ in range(2):
        lake.create_tables()
    assert get_row_counts() == initial_counts


def test_incremental_backfill_matches_full_backfill(spark, tmp_path):
    run_dates = [day(AUGUST), day(SEPTEMBER), day("2020-10-01")]
    data_dir = write_inputs(
        tmp_path / "inputs",
        equipment=[
            ("1", f"pump of {run:%B}", "A", at(str(run)), run) for run in run_dates[::2]
        ],
        equipment_sensors=[("1", "1", run) for run in run_dates[:2]],
        failure_log=[(line(), run) for run in run_dates],
    )
    inputs = Inputs(spark, data_dir)
    pending = etl.Deliveries(inputs.snapshots, inputs.sensor_lists, inputs.lines)
    full_lake = Lakehouse(spark)
    incremental_lake = Lakehouse(spark)
    assert etl.backfill(full_lake, pending) == list(map(str, run_dates))
    assert etl.backfill(incremental_lake, pending, last=run_dates[0]) == [AUGUST]
    assert etl.backfill(incremental_lake, pending, first=run_dates[1]) == [
        SEPTEMBER,
        "2020-10-01",
    ]
    assert read_all_tables(incremental_lake) == read_all_tables(full_lake)
    assert_rows(
        full_lake.mart.read().select("partition", "equipment_name", "count"),
        [
            (AUGUST, "pump of August", 1),
            (SEPTEMBER, "pump of August", 1),
            ("2020-10-01", None, 1),
        ],
    )


def test_corrected_delivery_clears_quarantine(spark):
    lake = Lakehouse(spark)
    for texts, rejected_count in (
        ([line(), line(vibration="")], 1),
        ([line(), line()], 0),
    ):
        etl.publish_validated(
            lake, make_df(spark, "failure_log", [(t, day(AUGUST)) for t in texts])
        )
        assert lake.quarantine.read().count() == rejected_count
        assert lake.records.read().count() == len(texts) - rejected_count
