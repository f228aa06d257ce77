"""Streaming tables: a stop at the worst moment and any order of arrival give the batch result."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faultmart.definitions import sql_definitions
from faultmart.sources.appended import AppendedTable
from faultmart.sources.inputs import Inputs
from faultmart.streaming import jobs
from faultmart.streaming.dimension import LiveDimension
from faultmart.streaming.errors import BurstAlerts, Incidents
from faultmart.streaming.feeds import follow
from faultmart.streaming.logs import LogLayers
from tests.awkward import RUNS, generate_edge_case_tables
from tests.builders import (
    at,
    day,
    make_df,
    history,
    line,
    pairs,
    make_record,
    write_inputs,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    fetch_sql_rows,
)


def count_committed_batches(root: Path) -> int:
    return len(list(root.glob("live/*/checkpoint/commits/[0-9]*")))


@pytest.fixture(scope="module")
def unordered_dir(tmp_path_factory) -> str:
    """Input tables of three files each, over which the rows are spread at random."""
    tables = generate_edge_case_tables(seed=4)
    burst = [line(f"2020-7-31 23:{minute}:0", "7") for minute in range(35, 60)]
    tables["failure_log"] += [(text, day("2020-08-01")) for text in burst]
    tables["equipment_sensors"].append(("1", "7", RUNS[-1]))
    for rows in tables.values():
        Random(1).shuffle(rows)
    return write_inputs(tmp_path_factory.mktemp("unordered"), files=3, **tables)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_failure_mart,
        jobs.stream_dimension_history,
        jobs.stream_drop_resent_lines,
        jobs.stream_sensor_status,
        jobs.stream_error_burst_alerts,
        jobs.stream_equipment_incidents,
        jobs.stream_errors_after_warning,
    ],
)
def test_batch_stored_before_a_stop_counts_once(
    spark, unordered_dir, tmp_path, monkeypatch, job
):
    append = AppendedTable.append

    def append_then_stop(table, rows, label):
        append(table, rows, label)
        if label == "1":
            raise TimeoutError("stopped before the checkpoint")

    monkeypatch.setattr(AppendedTable, "append", append_then_stop)
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        job(spark, unordered_dir, str(tmp_path))
    result = job(spark, unordered_dir, str(tmp_path))
    assert not result.isEmpty() and count_committed_batches(tmp_path) == 3
    assert not list(tmp_path.glob("live/*/inbox"))
    assert_matches_sql(result, sql_definitions()[job.__name__], unordered_dir)


def test_lone_file_takes_several_batches_with_a_stop_and_may_grow(
    spark, tmp_path, monkeypatch
):
    def deliver(name: str, count: int) -> None:
        rows = [(line(), day("2020-10-01"))] * count
        pq.write_table(make_df(spark, "failure_log", rows).toArrow(), table / name)

    def load() -> int:
        return jobs.stream_log_to_silver(
            spark, str(table.parent), str(tmp_path)
        ).count()

    consume, batches_at_start = LogLayers.consume, []

    def noting_starts(layers, *arguments):
        batches_at_start.append(count_committed_batches(tmp_path))
        consume(layers, *arguments)

    monkeypatch.setattr(LogLayers, "consume", noting_starts)
    table = tmp_path / "new inputs/failure_log.parquet"
    table.mkdir(parents=True)
    deliver("first.parquet", 6)
    assert load() == 6
    assert (
        0
        == batches_at_start[0]
        < batches_at_start[1]
        < count_committed_batches(tmp_path) - 1
    )
    deliver("first.parquet", 10)
    assert load() == 10
    deliver("second.parquet", 3)
    assert load() == load() == 13


def test_each_line_lands_once_in_bronze_and_in_silver_or_quarantine(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        silver = jobs.stream_log_to_silver(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(silver, sql_definitions()["stream_log_to_silver"], awkward_dir)
    layers = LogLayers(spark, str(tmp_path))
    bronze = layers.read("bronze").selectExpr("value", "date(partition)")
    assert_rows(bronze, collect_rows(Inputs(spark, awkward_dir).lines))
    quarantine = layers.read("quarantine").selectExpr(
        "date(partition)", "value", "reason"
    )
    assert_rows(
        quarantine, fetch_sql_rows(sql_definitions()["log_quarantine"], awkward_dir)
    )


def test_following_goes_on_until_it_is_stopped(spark, tmp_path):
    def deliver() -> None:
        arriving = make_df(spark, "failure_log", [(line(), day("2020-10-01"))])
        arriving.write.parquet(inputs.path("failure_log"), mode="append")

    def wait_for_records(count: int) -> None:
        deadline = monotonic() + 120
        while layers.read().count() != count:
            assert monotonic() < deadline and not following.done()
            sleep(0.5)

    inputs = Inputs(spark, str(tmp_path))
    layers = LogLayers(spark, str(tmp_path / "layers"))
    deliver()
    with ThreadPoolExecutor(1) as pool:
        following = pool.submit(follow, inputs, "failure_log", layers, every="1 second")
        try:
            wait_for_records(1)
            deliver()
            wait_for_records(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert following.result().count() == 2


def test_late_record_joins_two_incidents(spark, tmp_path):
    before, between, behind = map(
        at, ["2020-07-31 23:30", "2020-08-01 00:00", "2020-08-01 00:30"]
    )
    table = Incidents(spark, str(tmp_path), pairs(spark, ("a", "1"), ("a", "2")))
    table.merge(history(spark, [make_record(before, "2"), make_record(behind, "1")]), 0)
    assert_rows(
        table.read(), [("a", before, before, 1, "2"), ("a", behind, behind, 1, "1")]
    )
    table.merge(history(spark, [make_record(between, "1")]), 1)
    assert_rows(table.read(), [("a", before, behind, 3, "2")])


def test_late_line_raises_and_then_updates_an_alert_without_rewriting_others(
    spark, tmp_path
):
    def arrive(*lines: str) -> None:
        batch = make_df(
            spark, "failure_log", [(text, day("2020-10-01")) for text in lines]
        )
        batch.coalesce(1).write.parquet(inputs.path("failure_log"), mode="append")
        follow(inputs, "failure_log", table)

    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", files=0))
    listed = pairs(spark, ("a", "1"), ("a", "2"), ("b", "3"))
    table = BurstAlerts(spark, str(tmp_path), listed, inputs.lines, min_errors=2)
    window = ("a", at("2020-07-31 23:15"), at("2020-08-01 00:15"))
    arrive(line("2020-8-1 0:14:59", "1"), line(sensor="3"), line(sensor="3"))
    assert_rows(table.read().select("equipment_id"), [("b",)] * 4)
    arrive(line("2020-7-31 23:15:0", "1"))
    [newest] = tmp_path.glob(
        f"live/burst_alerts/*/batch={count_committed_batches(tmp_path) - 1}"
    )
    assert_rows(spark.read.parquet(str(newest)), [(*window, 2, 1)])
    arrive(line("2020-7-31 23:29:59", "2"))
    assert_rows(table.read().filter("errors > 2"), [(*window, 3, 2)])
    assert table.read().count() == 8


def test_alerts_keep_one_count_per_sensor_and_quarter_hour_and_no_window_state(
    spark, tmp_path
):
    lines = [(line(f"2020-8-1 7:{minute}:0"), RUNS[-1]) for minute in range(30)]
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", failure_log=lines))
    table = BurstAlerts(spark, str(tmp_path), pairs(spark, ("a", "1")), inputs.lines)
    table.consume(
        spark.readStream.schema(inputs.lines.schema).parquet(inputs.path("failure_log"))
    )
    assert_rows(table.read().select("errors", "sensors"), [(30, 1)] * 3)
    assert not list(tmp_path.glob("live/burst_alerts/checkpoint/state/*"))
    assert_rows(
        spark.read.parquet(f"{table.path}/counts").select("errors"), [(15,)] * 2
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_alerts_are_exact_at_every_time_of_day(request, tmp_path, session):
    random, start = Random(2), at("2020-07-31 12:00")
    times = (start + timedelta(seconds=random.randrange(86_400)) for _ in range(480))
    lines = [(line(str(time), str(random.randrange(12))), RUNS[-1]) for time in times]
    listed = [
        (own, str(sensor), RUNS[-1]) for own in ("a", "b", None) for sensor in range(12)
    ]
    folder = write_inputs(
        tmp_path / "inputs", 3, failure_log=lines, equipment_sensors=listed[1:]
    )
    result = jobs.stream_error_burst_alerts(
        request.getfixturevalue(session), folder, str(tmp_path)
    )
    assert not result.isEmpty() and count_committed_batches(tmp_path) == 3
    assert_matches_sql(result, sql_definitions()["stream_error_burst_alerts"], folder)


def test_every_batch_leaves_one_current_row_per_id_and_no_scratch(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    table = LiveDimension(session, str(tmp_path))
    for number, (month, current) in enumerate(
        [("02", "02"), ("04", "04"), ("03", "04")]
    ):
        row = ("1", month, "A", at(f"2020-{month}-01"), day("2020-08-01"))
        table.merge(make_df(session, "equipment", [row]), number)
        assert table.read().count() == number + 1
        assert_rows(table.read().filter("current").select("name"), [(current,)])
        assert not list((tmp_path / "scratch").iterdir())
