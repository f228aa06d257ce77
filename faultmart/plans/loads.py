"""Jobs that load pending deliveries into stored tables."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart import etl, schemas
from faultmart.operators.deliveries import filter_by_run_date, list_run_dates
from faultmart.operators.log_parser import (
    ErrPolicy,
    parse_log,
    recover_records,
    split_concatenated_records,
)
from faultmart.operators.scd2 import deduplicate_snapshots
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import LAYERS, Lakehouse, resolve_storage_root
from faultmart.sources.partitioned import PartitionedTable, with_audit_columns
from faultmart.sources.versioned import VersionedTable


def etl_backfill_runs(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill the deliveries from `first` to `last` and return every run's mart.

    Use it after an outage. Each delivery gets its own partition in every layer, and its mart is
    built from its own lines and sensor list, using the dimension as of its snapshot's merge.
    A late-arriving line is therefore counted in the run that delivered it.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    lake.dimension.start_from(inputs.dimension)
    pending = etl.Deliveries(inputs.snapshots, inputs.sensor_lists, inputs.lines)
    etl.backfill(lake, pending, first, last)
    return lake.mart.read().drop("etl_inserted")


def _ensure_backfilled(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Lakehouse, list]:
    """Return the lakehouse and its loaded runs, backfilling first if the mart has no partitions."""
    lake = Lakehouse(spark, root)
    if not lake.mart.partitions():
        etl_backfill_runs(spark, data_dir, lake.root)
    bronze_tables = lake.tables("bronze").values()
    return lake, sorted({run for table in bronze_tables for run in table.partitions()})


def reprocess_from_bronze(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    runs: Sequence[str] | None = None,
    layers: Sequence[str] = etl.DERIVED_LAYERS,
    err_policy: ErrPolicy = "null",
) -> DataFrame:
    """Reprocess runs from bronze, parsing `err` as null by default; return every run's mart.

    Use it when a parsing rule has changed. Each run keeps its own sensor list and historical
    equipment names, and other runs aren't modified. Defaults to the second and fourth oldest runs,
    so their means can be compared with those of adjacent runs.
    """
    lake, loaded_runs = _ensure_backfilled(spark, data_dir, root)
    etl.reprocess(
        lake,
        loaded_runs[1:4:2] if runs is None else runs,
        layers,
        err_policy=err_policy,
    )
    return lake.mart.read().drop("etl_inserted")


def etl_withdraw_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    partition: str | None = None,
) -> DataFrame:
    """Roll back a bad delivery (by default the second newest) in all tables; return the dimension.

    Its versions are deleted, the versions it closed are extended, and later rows that it caused to
    be skipped as late are applied. Later marts are restated if an equipment, name or group changes.
    """
    lake, loaded_runs = _ensure_backfilled(spark, data_dir, root)
    for run in [partition] if partition else loaded_runs[-2:-1]:
        etl.withdraw(lake, run)
    return lake.dimension.read()


def setup_layer_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Seed the silver tables from stored data, then recreate and describe all six catalog tables.

    Each layer is created, dropped and recreated. This replaces outdated definitions, and the row
    counts in the result confirm that no data was lost.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse(spark, root, database or f"equipment_{uuid4().hex}")
    lake.dimension.start_from(inputs.dimension)
    lake.records.replace(inputs.history)
    descriptions = []
    for layer in LAYERS:
        lake.create_layer(layer)
        lake.drop_layer(layer)
        lake.create_layer(layer)
        for name, table in lake.tables(layer).items():
            id_columns = [F.lit(layer).alias("layer"), F.lit(name).alias("table_name")]
            descriptions.append(table.entry.describe().select(*id_columns, "*"))
    return reduce(DataFrame.unionByName, descriptions)


def silver_log_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse the delivered lines into the silver log, partitioned by delivery, and return it.

    Every line produces one record, so totals can be reconciled with the raw log. Duplicates are
    kept, and unparseable fields become null.
    """
    table = Lakehouse(spark, root).records
    etl.publish_deliveries(table, parse_log(Inputs(spark, data_dir).lines))
    return table.read().drop("etl_inserted")


def log_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish only valid lines to the silver log; quarantine and return the rejected ones.

    Use it instead of `silver_log_load` when consumers of silver can't handle nulls. Each rejected
    line is stored in full with the first matching reason, so it can be repaired and loaded later.
    """
    lake = Lakehouse(spark, root)
    etl.publish_validated(lake, Inputs(spark, data_dir).lines)
    run_date = F.to_date("partition").alias("run_date")
    return lake.quarantine.read().select(run_date, "value", "reason")


def log_split_glued_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered records, splitting lines that contain several concatenated records.

    Collectors sometimes drop a newline, and the standard parser then reads only the first record.
    This job splits lines at the start of each bracketed date, then numbers and parses each part.
    """
    return parse_log(split_concatenated_records(Inputs(spark, data_dir).lines)).drop(
        "value"
    )


def log_recover_rejected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recover and publish valid records from the lines that `log_quarantine` rejects.

    These records were concatenated with each other or with a fragment. They are written to a
    separate table, partitioned by delivery, which can be read together with the silver log.
    """
    lines = Inputs(spark, data_dir).lines
    path = f"{resolve_storage_root(spark, root)}/silver/recovered_records"
    table = PartitionedTable(spark, path, schemas.table(schemas.RECORD, schemas.AUDIT))
    etl.publish_deliveries(table, recover_records(lines), list_run_dates(lines))
    return table.read().drop("etl_inserted")


def upsert_equipment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each equipment's last delivered state; rows with a null id never match and accumulate.

    Unlike the dimension, this table keeps no history: a later delivery overwrites an earlier one
    even if its export time is older. `partition` identifies the delivery that last wrote each row.
    """
    snapshots = Inputs(spark, data_dir).snapshots
    source = deduplicate_snapshots(snapshots).unionByName(
        snapshots.filter("equipment_id IS NULL")
    )
    path = f"{resolve_storage_root(spark, root)}/silver/equipment_latest"
    table = VersionedTable(spark, path, schemas.table(schemas.EQUIPMENT, schemas.AUDIT))
    return _upsert_runs_in_order(
        table, source, list_run_dates(snapshots), ["equipment_id"]
    )


def upsert_sensor_pairs(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    keys: Sequence[str] = ("equipment_id", "sensor_id"),
) -> DataFrame:
    """Upsert every equipment-sensor pair ever delivered, with the last delivery that listed it.

    Rows are never deleted, so a reassigned sensor can still be traced to its former equipment. A
    pair with a null id never matches and is inserted once per delivery.
    """
    sensor_lists = Inputs(spark, data_dir).sensor_lists
    path = f"{resolve_storage_root(spark, root)}/silver/sensor_register"
    table = VersionedTable(
        spark, path, schemas.table(schemas.SENSOR_PAIR, schemas.AUDIT)
    )
    return _upsert_runs_in_order(
        table, sensor_lists.distinct(), list_run_dates(sensor_lists), keys
    )


def _upsert_runs_in_order(
    table: VersionedTable, source: DataFrame, runs: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Upsert each run only once, since replaying a run would duplicate its rows with null keys."""
    for run in runs:
        if not table.versions.has(run):
            table.upsert(
                with_audit_columns(filter_by_run_date(source, run), run),
                keys,
                label=run,
            )
    return table.read().drop("etl_inserted")
