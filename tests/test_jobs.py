"""Tests for every job against its SQL definition on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from faultmart.definitions import sql_definitions
from faultmart.jobs import all_jobs
from tests.comparison import assert_matches_sql, get_physical_plan

JOBS = all_jobs()
DEFINITIONS = sql_definitions()

# Spark session fixture for each dataset. Edge-case data exercises the large-data code paths.
SESSIONS = {"small_dir": "spark", "awkward_dir": "spark_at_scale", "empty_dir": "spark"}
CASES = [(name, data) for data in SESSIONS for name in JOBS]


def check(spark: SparkSession, name: str, data_dir: str, is_empty: bool) -> None:
    result = JOBS[name](spark, data_dir)
    plan = get_physical_plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
    if name in DEFINITIONS:
        assert_matches_sql(result, DEFINITIONS[name], data_dir)
    else:
        assert (result.toArrow().num_rows == 0) == is_empty


@pytest.fixture(scope="module")
def outcomes(request) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since small jobs spend most of their time waiting."""
    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    selected = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(
            check,
            get_fixture(SESSIONS[data]),
            name,
            get_fixture(data),
            data == "empty_dir",
        )
        for name, data in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_sql_definition(outcomes, name, data):
    outcomes[name, data].result()


def test_every_sql_definition_has_a_job():
    assert DEFINITIONS.keys() <= JOBS.keys()
