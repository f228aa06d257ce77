"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from faultmart.cli import main
from faultmart.jobs import all_jobs
from faultmart.streaming.logs import SensorStatus
from tests.builders import day, make_df, line, write_source
from tests.comparison import assert_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args: object) -> str:
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_command


def test_load_then_report_and_query(spark, run, tmp_path, database):
    lake_args = ["--root", tmp_path / "lake", "--database", database]
    with pytest.raises(SystemExit, match="no mart"):
        run("report", "levels", *lake_args)
    run(
        "load",
        "--source",
        write_source(tmp_path / "source"),
        "--partition",
        "2020-08-01",
        *lake_args,
    )
    run("reprocess", "--partitions", "2020-08-01", *lake_args)

    run("report", "levels", "--output", tmp_path / "levels", *lake_args)
    levels_df = spark.read.parquet(str(tmp_path / "levels"))
    assert_rows(levels_df, [("ERROR", 3), ("WARNING", 1), (None, 0)])
    with pytest.raises(SystemExit, match="no partition 2020-09-01"):
        run("report", "levels", "--partitions", "2020-09-01", *lake_args)

    run("drop-tables", *lake_args)
    assert not spark.catalog.listTables(database)
    assert "pump" in run(
        "sql", f"SELECT name FROM {database}.dim_equipment", *lake_args
    )
    unused_output = run("unused", tmp_path / "lake/silver/dim_equipment", "--keep", 1)
    assert len(unused_output.splitlines()) == 1


def test_job_accepts_only_supported_options(spark, run, small_dir, tmp_path):
    output = str(tmp_path / "mart")
    run(
        "job",
        "gold_mart_for_years",
        "--inputs",
        small_dir,
        "--years",
        2020,
        "--output",
        output,
    )
    assert_rows(
        spark.read.parquet(output).selectExpr("year(created_at_dt)").distinct(),
        [(2020,)],
    )
    with pytest.raises(SystemExit, match="takes no --years"):
        run("job", "failures_by_level", "--inputs", small_dir, "--years", 2020)


def test_job_publishes_requested_partition(run, small_dir, tmp_path, database):
    job_args = ["job", "gold_failure_mart", "--inputs", small_dir, "--root", tmp_path]
    with pytest.raises(SystemExit, match="needs --partition"):
        run(*job_args)
    run(*job_args, "--partition", "closing", "--database", database)
    lake_args = ["--root", tmp_path, "--database", database]
    assert "failures_by_level" in run(
        "report", "main", "--partitions", "closing", *lake_args
    )


def test_follow_ingests_only_new_files(spark, run, tmp_path, database):
    status = SensorStatus(spark, str(tmp_path / "lake"))
    for expected_failures in (1, 2):
        batch_df = make_df(spark, "failure_log", [(line(), day("2020-10-01"))])
        batch_df.write.parquet(str(tmp_path / "failure_log.parquet"), mode="append")
        run(
            "follow",
            "stream_sensor_status",
            "--inputs",
            tmp_path,
            "--root",
            tmp_path / "lake",
        )
        assert_rows(
            status.read().select("sensor_id", "failures"), [("1", expected_failures)]
        )

    lake_args = ["--root", tmp_path / "lake", "--database", database]
    run("compact", "sensor_status", *lake_args)
    assert "|2000 " in run(
        "sql", f"SELECT 1000 * failures FROM {database}.sensor_status", *lake_args
    )


def test_lists_all_jobs_with_descriptions(run):
    descriptions = dict(entry.split(maxsplit=1) for entry in run("jobs").splitlines())
    assert descriptions.keys() == all_jobs().keys()


def test_jobs_documentation_is_up_to_date(run):
    assert (
        run("jobs", "--markdown")
        == (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    )
