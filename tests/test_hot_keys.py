"""Tests that skew-handling operators return exact results and distribute hot keys across tasks."""

import math
from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from faultmart.analytics import limits
from faultmart.definitions import sql_definitions
from faultmart.operators import ordered
from faultmart.operators.components import connected_components
from faultmart.operators.joins import (
    Lookup,
    get_broadcast_threshold,
    self_join_pairs,
    estimate_memory_bytes,
)
from faultmart.operators.ranking import exact_percentiles, build_histogram
from faultmart.sources.inputs import Inputs
from tests.builders import at, make_df, reading
from tests.comparison import (
    assert_partitions_balanced,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    """Return a skewed DataFrame in which every third row has key 0."""
    df = spark_at_scale.range(30_000, numPartitions=8)
    return df.selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS key", "id AS position"
    )


@pytest.fixture(params=["counted blocks", "given blocks"])
def block(request, spark):
    return None if request.param == "counted blocks" else F.expr("position DIV 7")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_salted(spark_at_scale, skewed, how):
    labels = spark_at_scale.range(40_000).selectExpr("id DIV 2 AS key", "id AS label")
    joined = Lookup(labels, "key").join_to(skewed, how)
    assert_rows(joined, collect_rows(skewed.join(labels, "key", how)))
    assert_partitions_balanced(joined)


def test_salting_supports_nested_map_columns(spark_at_scale, skewed):
    df = skewed.withColumn(
        "details", F.struct(F.create_map(F.lit("place"), "position"))
    )
    joined = Lookup(spark_at_scale.range(30_000).toDF("key"), "key").join_to(df)
    assert joined.filter("details IS NOT NULL").count() == 30_000
    assert_partitions_balanced(joined)


def test_self_join_distributes_hot_key_across_partitions(spark):
    pairs = self_join_pairs(
        spark.range(400).withColumn("key", F.lit("a")), ["key"], "id", block_size=20
    )
    assert pairs.count() == pairs.distinct().count() == math.comb(400, 2)
    assert_partitions_balanced(pairs)


def test_lookup_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    assert get_broadcast_threshold(session) == 65_536
    for row_count, is_salted in ((100, False), (100_000, True)):
        joined = Lookup(session.range(row_count), "id").join_to(session.range(100_000))
        assert ("_salt" in get_physical_plan(joined)) == is_salted


def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    versions = F.array_repeat(F.struct(F.lit("n" * 1000).alias("name")), 100)
    lookup = Lookup(
        session.range(100, numPartitions=1).withColumn("versions", versions), "id"
    )
    joined = lookup.join_to(session.range(100_000))
    assert "SortMergeJoin" in get_physical_plan(
        joined
    ) and "_salt" in get_physical_plan(joined)


def test_memory_estimate_includes_nested_and_null_values(spark):
    df = spark.sql(
        "SELECT 1 AS a, array('xyz', NULL) AS b, map('é', 2) AS c, string(NULL) AS d"
    )
    assert estimate_memory_bytes(df) == 10 * 8 + len("xyzé".encode())
    assert estimate_memory_bytes(df.limit(0)) == 0


@pytest.mark.parametrize("reverse", [False, True])
def test_prefix_scan_propagates_aggregates_across_blocks(
    spark_at_scale, block, reverse
):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), n, rng.choice([None, -4, 1, 9, n])) for n in range(2500)
    ]
    expected = []
    for key, position, value in rows:
        window_rows = rows[position + 1 :] if reverse else rows[:position]
        values = [v for k, _, v in window_rows if k == key and v is not None]
        expected.append((key, position, value, sum(values), max(values, default=None)))
    df = make_df(spark_at_scale, "key string, position long, value long", rows)
    aggregates = {
        "total": ordered.running_sum("value"),
        "highest": ordered.running_max("value"),
    }
    assert_rows(
        ordered.prefix_scan(df, ["key"], ["position"], aggregates, block, reverse),
        expected,
    )


def test_prefix_scan_distributes_hot_key_across_partitions(skewed, block):
    aggregates = {"previous": ordered.running_max("position")}
    scanned = ordered.prefix_scan(skewed, ["key"], ["position"], aggregates, block)
    assert_partitions_balanced(scanned.filter("previous IS DISTINCT FROM position"))


@pytest.mark.parametrize("min_length", [1, 5])
def test_consecutive_runs_are_merged_across_blocks(spark_at_scale, block, min_length):
    rng = Random(1)
    values = "".join(
        rng.choice("xyz") * rng.choice([1, 1, 2, 5, 300]) for _ in range(60)
    )
    lengths = [len(list(run)) for _, run in groupby(values)]
    ends = zip(lengths, accumulate(lengths), strict=True)
    expected = [
        (end - length, end - 1, length) for length, end in ends if length >= min_length
    ]
    rows = [("a", position, value) for position, value in enumerate(values)]
    runs = ordered.collapse_runs(
        make_df(spark_at_scale, "key string, position long, value string", rows),
        ["key"],
        ["position"],
        lambda previous, row: previous["value"] == row["value"],
        block,
        min_length,
    )
    assert_rows(
        runs.selectExpr("first.position AS a", "last.position AS b", "length"), expected
    )


def test_as_of_join_matches_latest_change_at_or_before_each_row(spark):
    start = at("2020-01-01 10:30")
    later = start + timedelta(days=400)
    changes = [("a", start, "first"), ("a", later, "second"), (None, start, "keyless")]
    expected = [
        ("a", start - timedelta(microseconds=1), None),
        ("a", start, "first"),
        ("a", start, "first"),
        ("a", later - timedelta(days=1), "first"),
        ("a", later, "second"),
        ("a", None, None),
        ("b", later, None),
        (None, later, None),
    ]
    joined = ordered.as_of_join(
        make_df(spark, "key string, time timestamp_ntz", [row[:2] for row in expected]),
        make_df(spark, "key string, time timestamp_ntz, state string", changes),
        "key",
        "time",
        "change",
    )
    assert_rows(joined.select("key", "time", "change.state"), expected)


def test_exact_percentiles_use_nearest_rank(spark):
    rng = Random(1)
    samples = {
        "one": [5],
        "two": [1, 2],
        "mostly equal": [7] * 97 + [-3000, 999.99, 1000],
        "wide": [rng.uniform(-9000, 9000) for _ in range(1001)],
        "extreme": ["-9999999999999999.99", -0.01, 0.01, "9999999999999999.99"],
    }
    percentiles = {"p01": 1, "p50": 50, "p99": 99, "p100": 100}
    rows = [
        (key, reading(value)) for key, values in samples.items() for value in values
    ]
    expected = []
    for key, values in samples.items():
        ranked = sorted(map(reading, values))
        quantiles = (
            ranked[math.ceil(len(values) * p / 100) - 1] for p in percentiles.values()
        )
        expected.append((key, len(values), *quantiles))
    histogram = build_histogram(
        make_df(spark, "key string, reading decimal(18,2)", rows), ["key"]
    )
    assert_rows(exact_percentiles(histogram, ["key"], percentiles), expected)


def test_percentiles_and_outliers_match_sql_above_sort_limit(
    spark_at_scale, awkward_dir
):
    inputs = Inputs(spark_at_scale, awkward_dir)
    definitions = sql_definitions()
    percentiles = limits.equipment_percentiles(
        inputs.history, inputs.pairs, sort_limit=300
    )
    outliers = limits.detect_outliers(inputs.history, sort_limit=300)
    assert "band" in get_physical_plan(percentiles)
    assert_matches_sql(
        percentiles, definitions["equipment_reading_percentiles"], awkward_dir
    )
    assert_matches_sql(outliers, definitions["sensor_reading_outliers"], awkward_dir)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(500)]
    star = [("s", f"s{n}") for n in range(500)]
    pair_and_self_loop = [("p", "p2"), ("p2", "p"), ("loop", "loop")]
    edges = make_df(spark, "a string, b string", chain + star + pair_and_self_loop)
    components = connected_components(edges, "a", "b")
    summary = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(
        summary.drop("component"),
        [("c0", "c99", 501), ("s", "s99", 501), ("p", "p2", 2)],
    )
