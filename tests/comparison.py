"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import json
import math
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart.definitions import expand_shared_expressions
from faultmart.sources.inputs import INPUT_SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples. Arrow preserves wall-clock times in any system time zone."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_rows_read(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the rows that `action` reads from files, according to Spark's event log."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    app_id = uuid4().hex
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        app_id, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / app_id).read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the library's shared expressions."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_shared_expressions(query)).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as `query` run on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert (
            df.columns == expected.columns
        ), f"{df.columns} are not {expected.columns}"
        assert_rows(df, expected.fetchall())


def assert_partitions_balanced(df: DataFrame) -> None:
    """Assert that every partition holds less than a quarter of the rows."""
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(sizes) < sum(sizes) / 4, f"partition sizes are {sizes}"
