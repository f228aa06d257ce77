"""Tests for partition overwrites, upserts and merges on stored tables, including failed writes."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.operators.upsert import apply_upsert
from faultmart.schemas import COUNT, DATE, TEXT
from faultmart.sources.appended import AppendedTable
from faultmart.sources.catalog import CatalogEntry, create_database
from faultmart.sources.partitioned import PartitionedTable
from faultmart.sources.scratch import materialize, scratch_scope
from faultmart.sources.versioned import VersionedTable
from faultmart.sources.versions import ConcurrentWriteError
from tests.builders import day, make_df
from tests.comparison import assert_partitions_balanced, assert_rows, collect_rows

KEYED_SCHEMA = schemas.table(a=TEXT, b=TEXT, amount=COUNT)
DAILY_SCHEMA = schemas.table(day=DATE, amount=COUNT)


def make_df_failing_on_last_row(spark) -> DataFrame:
    """Return a DataFrame that raises on its last row, after most rows have been written."""
    amount_expr = (
        "CASE WHEN id < 99 THEN id ELSE raise_error('disk full') END AS amount"
    )
    return spark.range(100, numPartitions=4).selectExpr(
        "string(id) AS a", "'x' AS b", amount_expr
    )


class TestPartitionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> PartitionedTable:
        table = PartitionedTable(
            spark, str(tmp_path), schemas.table(KEYED_SCHEMA, schemas.AUDIT)
        )
        table.publish(make_df(spark, KEYED_SCHEMA, [("1", "x", 1)] * 2), "2020-08-01")
        table.publish(make_df(spark, KEYED_SCHEMA, [("2", "x", 2)]), "2020-09-01")
        return table

    def test_publish_overwrites_one_partition_and_preserves_other_load_times(
        self, spark, table
    ):
        other_partition_rows = collect_rows(table.read(["2020-08-01"]))
        for _ in range(2):
            table.publish(make_df(spark, KEYED_SCHEMA, [("3", None, 3)]), "2020-09-01")
        assert_rows(table.read(["2020-08-01"]), other_partition_rows)
        assert_rows(
            table.read(["2020-09-01"]).drop("etl_inserted"),
            [("3", None, 3, "2020-09-01")],
        )
        assert table.read().filter("etl_inserted IS NULL").isEmpty()

    def test_publish_empty_df_clears_partition(self, spark, table):
        table.publish(schemas.empty(spark, KEYED_SCHEMA), "2020-08-01")
        assert_rows(table.read().select("a"), [("2",)])

    def test_partition_values_support_path_unsafe_characters(self, spark, table):
        table.publish(make_df(spark, KEYED_SCHEMA, [("3", "x", 3)]), "../re run: 50%")
        assert_rows(
            table.read(["../re run: 50%"]).select("partition"), [("../re run: 50%",)]
        )

    def test_failed_write_preserves_existing_rows(self, spark, table):
        original_rows = collect_rows(table.read())
        with pytest.raises(Exception, match="disk full"):
            table.publish(make_df_failing_on_last_row(spark), "2020-09-01")
        assert_rows(table.read(), original_rows)

    def test_publish_rejects_missing_column(self, spark, table):
        with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
            table.publish(make_df(spark, "a string", [("3",)]), "2020-09-01")


class TestVersionedTable:
    FIRST = [("1", "x", 1), ("2", "x", 2), ("3", None, 3)]

    @pytest.fixture
    def table(self, spark, tmp_path) -> VersionedTable:
        table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA)
        table.replace(make_df(spark, KEYED_SCHEMA, self.FIRST), label="first run")
        return table

    def test_upserts_match_dict_reference_model(self, spark, table):
        rng = Random(1)
        expected_by_key = {row[:2]: row for row in self.FIRST[:2]}
        expected_null_key_rows = self.FIRST[2:]
        for _ in range(3):
            keys = rng.sample([(a, b) for a in "123" for b in ("x", "X", "")], 4)
            keyed_rows = [(*key, rng.choice([None, 7, 8])) for key in keys]
            null_key_rows = [("3", None, 3), ("3", None, 3), (None, None, None)]
            table.upsert(
                make_df(spark, KEYED_SCHEMA, keyed_rows + null_key_rows), ["a", "b"]
            )
            expected_by_key |= {row[:2]: row for row in keyed_rows}
            expected_null_key_rows += null_key_rows
            assert_rows(
                table.read(), [*expected_by_key.values(), *expected_null_key_rows]
            )

    @pytest.mark.parametrize("key", ["1", "new"])
    def test_upsert_rejects_duplicate_source_keys(self, spark, table, key):
        with pytest.raises(Exception, match=f'repeats the key {{"a":"{key}"}}'):
            table.upsert(make_df(spark, KEYED_SCHEMA, [(key, "x", 5)] * 2), ["a"])
        assert_rows(table.read(), self.FIRST)

    def test_upsert_into_empty_table_rejects_duplicate_source_keys(
        self, spark, tmp_path
    ):
        table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA)
        with pytest.raises(Exception, match="repeats the key"):
            table.upsert(
                make_df(spark, KEYED_SCHEMA, [("1", "x", 5), ("1", "y", 6)]), ["a"]
            )
        assert table.read().isEmpty()

    def test_failed_write_preserves_existing_rows(self, spark, table):
        with pytest.raises(Exception, match="disk full"):
            table.replace(make_df_failing_on_last_row(spark), label="second run")
        assert_rows(table.read(), self.FIRST)
        assert not table.versions.has("second run")

    def test_earlier_versions_stay_readable(self, spark, table):
        snapshot_df = table.read()
        table.replace(schemas.empty(spark, KEYED_SCHEMA))
        table.start_from(snapshot_df)
        assert table.read().isEmpty()
        assert_rows(snapshot_df, self.FIRST)
        assert_rows(table.read("first run"), self.FIRST)
        with pytest.raises(LookupError):
            table.read("*")

    def test_stale_commit_raises_concurrent_write_error(self, spark, table):
        stale_version = table.versions.latest()
        table.upsert(make_df(spark, KEYED_SCHEMA, [("4", "x", 4)]), ["a"])
        with pytest.raises(ConcurrentWriteError):
            table.versions.add(stale_version.folders, "slow run", after=stale_version)
        assert table.read().count() == 4

    def test_unused_folders_are_listed_but_not_removed(self, spark, table):
        first_folder = table.versions.latest().folders
        table.replace(schemas.empty(spark, KEYED_SCHEMA))
        assert table.versions.unused_folders(keep=2) == []
        assert [
            Path(folder).name for folder in table.versions.unused_folders(keep=1)
        ] == [first_folder]
        assert_rows(table.read("first run"), self.FIRST)


def test_upsert_avoids_partition_skew_on_null_keys(spark_at_scale):
    df = spark_at_scale.range(30_000, numPartitions=32)
    df = df.selectExpr("CASE WHEN id % 3 > 0 THEN id END AS key", "0 AS amount")
    merged_df = apply_upsert(df, df, ["key"])
    assert merged_df.count() == 40_000
    assert_partitions_balanced(merged_df)


class TestAppendedTable:
    AUGUST, SEPTEMBER = day("2020-08-31"), day("2020-09-01")
    MERGED = [(AUGUST, 11), (SEPTEMBER, 2), (None, 33)]

    @pytest.fixture
    def table(self, spark, tmp_path, database) -> AppendedTable:
        create_database(spark, database, str(tmp_path / "database"))
        view_sql = "SELECT day, sum(amount) AS amount FROM {rows} GROUP BY day"
        entry = CatalogEntry(spark, database, "daily")
        table = AppendedTable(
            spark, str(tmp_path / "daily"), DAILY_SCHEMA, view_sql, entry
        )
        assert table.read().isEmpty()
        table.append(
            make_df(
                spark, DAILY_SCHEMA, [(self.AUGUST, 1), (self.SEPTEMBER, 2), (None, 3)]
            ),
            "1",
        )
        table.register()
        return table

    def append_late_rows(self, table: AppendedTable) -> None:
        table.append(
            make_df(table.spark, DAILY_SCHEMA, [(self.AUGUST, 10), (None, 30)]),
            "2020-10-01",
        )

    def test_append_is_idempotent_and_immediately_visible_in_sql(self, spark, table):
        original_files = set(table.read().inputFiles())
        for _ in range(2):
            self.append_late_rows(table)
        assert_rows(table.read(), self.MERGED)
        assert_rows(spark.table(table.entry.name), self.MERGED)
        assert original_files < set(table.read().inputFiles())

    def test_compaction_writes_one_row_per_key_and_keeps_appends_idempotent(
        self, spark, table
    ):
        self.append_late_rows(table)
        table.compact()
        self.append_late_rows(table)
        assert_rows(
            spark.read.parquet(*spark.table(table.entry.name).inputFiles()), self.MERGED
        )

    def test_failed_batch_is_not_committed(self, spark, table):
        original_rows = collect_rows(table.read())
        with pytest.raises(Exception, match="disk full"):
            table.append(
                make_df_failing_on_last_row(spark).withColumn(
                    "day", F.lit(self.AUGUST)
                ),
                "2",
            )
        assert_rows(table.read(), original_rows)
        assert not table.has("2")


def test_scratch_scope_deletes_only_its_own_files_on_exit(spark):
    def input_file_exists(df: DataFrame) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(outer_df)
        assert input_file_exists(scoped_df)
    assert input_file_exists(outer_df) and not input_file_exists(scoped_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(tmp_path) for file in files
    )


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(spark.range(3))
