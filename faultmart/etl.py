"""Batch ETL: deliveries to bronze, bronze to silver, silver to gold.

Each layer reads the output of the previous one, and every step is idempotent. To recover from a
failure at any point, rerun with the same arguments. A file-based run then skips the bronze and
silver partitions it already completed, provided that its input files are unchanged.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.operators import scd2
from faultmart.operators.attribution import deduplicate_pairs, resolve_sensor_owners
from faultmart.operators.deliveries import list_run_dates
from faultmart.operators.log_parser import (
    ErrPolicy,
    parse_log,
    rejected_lines,
    sound_records,
)
from faultmart.operators.mart import build_failure_mart
from faultmart.operators.upsert import apply_upsert
from faultmart.session import run_concurrently
from faultmart.sources import landing
from faultmart.sources.lakehouse import Lakehouse
from faultmart.sources.partitioned import PartitionedTable, with_audit_columns
from faultmart.sources.progress import LoadProgress, fingerprint_inputs
from faultmart.sources.scratch import materialize
from faultmart.sources.versioned import VersionedTable

# Layers that can be rebuilt from stored tables.
DERIVED_LAYERS = ("silver", "gold")


class Deliveries(NamedTuple):
    """The three input datasets for any number of deliveries; every row has a `run_date`."""

    snapshots: DataFrame
    sensor_lists: DataFrame
    lines: DataFrame


def run(
    spark: SparkSession,
    source: str,
    root: str,
    database: str | None,
    partition: str,
    exported_at: datetime | None = None,
    years: Sequence[int] | None = None,
) -> Lakehouse:
    """Load the files under `source` into all layers under `root` as a single daily run.

    `source` contains the directories `equipment` (JSON), `equipment_sensors` (CSV) and
    `equipment_failure_sensors` (text). `partition` is the run date as yyyy-MM-dd. Equipment rows
    without a timestamp get `exported_at`, which defaults to the start of that day. `years` limits
    the mart to those event years. If `database` is set, any missing tables are created in it.
    """
    run_date = date.fromisoformat(partition)
    lake = Lakehouse(spark, root, database)
    delivery = read_delivery(spark, source, run_date, exported_at)
    load(
        lake,
        delivery,
        [run_date.isoformat()],
        years,
        fingerprint_inputs(delivery, exported_at),
    )
    return lake


def read_delivery(
    spark: SparkSession,
    source: str,
    run_date: date,
    exported_at: datetime | None = None,
) -> Deliveries:
    """Read the raw files under `source` as one day's delivery; see `run` for the arguments."""
    exported_at = exported_at or datetime.combine(run_date, time())
    raw_dfs = (
        landing.read_equipment(spark, f"{source}/equipment", exported_at),
        landing.read_sensor_pairs(spark, f"{source}/equipment_sensors"),
        landing.read_log_lines(spark, f"{source}/equipment_failure_sensors"),
    )
    return Deliveries(*(df.withColumn("run_date", F.lit(run_date)) for df in raw_dfs))


def backfill(
    lake: Lakehouse,
    pending: Deliveries,
    first: date | None = None,
    last: date | None = None,
) -> list[str]:
    """Load pending deliveries from `first` to `last` (default: all) and return their run dates."""
    if first:
        pending = Deliveries(*(df.filter(F.col("run_date") >= first) for df in pending))
    if last:
        pending = Deliveries(*(df.filter(F.col("run_date") <= last) for df in pending))
    runs = list_run_dates(
        reduce(DataFrame.union, (df.select("run_date") for df in pending))
    )
    load(lake, pending, runs)
    return runs


def load(
    lake: Lakehouse,
    deliveries: Deliveries,
    runs: Sequence[str],
    years: Sequence[int] | None = None,
    input_fingerprint: str | None = None,
) -> None:
    """Load the deliveries of the given runs into all layers, scanning each source once.

    Pass `input_fingerprint`, which must change whenever the deliveries do, to make it resumable.
    """
    if lake.database:
        lake.create_tables()
    progress = LoadProgress(input_fingerprint, runs, last=lake.mart)
    progress.once(
        partial(publish_bronze, lake, deliveries, runs), *lake.tables("bronze").values()
    )
    publish_silver(lake, runs, progress)
    publish_gold(lake, runs, years)


def reprocess(
    lake: Lakehouse,
    runs: Sequence[str],
    layers: Sequence[str] = DERIVED_LAYERS,
    years: Sequence[int] | None = None,
    err_policy: ErrPolicy = "zero",
) -> None:
    """Rebuild the silver log or the mart for loaded runs, e.g. after a parsing rule changes.

    Reads only stored tables. Bronze, the dimension and all other runs are left unchanged.
    """
    _require_loaded(lake, runs)
    if "silver" in layers:
        publish_records(lake, runs, err_policy)
    if "gold" in layers:
        publish_gold(lake, runs, years)


def withdraw(lake: Lakehouse, run: str, years: Sequence[int] | None = None) -> None:
    """Roll back a run, leaving all tables as if it had never been loaded.

    Truncates the run's partitions, replays later runs' bronze snapshots onto the prior state of the
    dimension, and rebuilds their marts where a sensor owner has changed. Any other changes made to
    the dimension since that run, such as retirements, must be reapplied afterwards.
    """
    _require_loaded(lake, [run])
    run_tables = (
        *lake.tables("bronze").values(),
        lake.records,
        lake.mart,
        lake.quarantine,
    )
    partitions = {name for table in run_tables for name in table.partitions()}
    runs = sorted(filter(lake.dimension.versions.has, partitions | {run}))
    run_concurrently(lake.spark, *(partial(table.empty, run) for table in run_tables))

    index = runs.index(run)
    dimension = (
        lake.dimension_after(runs[index - 1])
        if index
        else lake.dimension.read_before(run)
    )
    for replay_run in runs[index:]:
        dimension = materialize(
            _upsert_snapshot(dimension, _read_snapshot(lake, replay_run))
        )
        pairs = deduplicate_pairs(lake.sensor_lists.read([replay_run]))
        old, new = (
            resolve_sensor_owners(pairs, df)
            for df in (lake.dimension_after(replay_run), dimension)
        )
        if not old.exceptAll(new).union(new.exceptAll(old)).isEmpty():
            _publish_mart(lake, replay_run, dimension, years)
        # Write this after the mart so that a retried rollback still detects the owner change.
        lake.restated_dimension.replace(dimension, label=replay_run)
    lake.dimension.replace(dimension)


def _require_loaded(lake: Lakehouse, runs: Sequence[str]) -> None:
    if missing_runs := [
        run_date for run_date in runs if not lake.dimension.versions.has(run_date)
    ]:
        raise LookupError(
            f"{lake.root} has not loaded the runs {', '.join(missing_runs)}"
        )


def publish_deliveries(
    table: PartitionedTable, rows: DataFrame, runs: Sequence[str] = ()
) -> None:
    """Overwrite the partition for each `run_date` in `rows` and for each run in `runs`."""
    table.replace(with_audit_columns(rows, F.col("run_date")), runs)


def publish_bronze(
    lake: Lakehouse, deliveries: Deliveries, runs: Sequence[str]
) -> None:
    """Write the raw deliveries to the bronze tables."""
    run_concurrently(
        lake.spark,
        partial(publish_deliveries, lake.snapshots, deliveries.snapshots, runs),
        partial(publish_deliveries, lake.sensor_lists, deliveries.sensor_lists, runs),
        partial(publish_deliveries, lake.lines, deliveries.lines, runs),
    )


def publish_records(
    lake: Lakehouse, runs: Sequence[str], err_policy: ErrPolicy = "zero"
) -> None:
    """Parse the runs' bronze lines into the silver log."""
    records = parse_log(lake.lines.read(runs), err_policy)
    lake.records.replace(with_audit_columns(records, F.col("partition")), runs)


def publish_silver(
    lake: Lakehouse, runs: Sequence[str], progress: LoadProgress | None = None
) -> None:
    """Parse the runs' bronze lines, and merge their snapshots into the dimension, oldest first."""

    def merge_each_snapshot() -> None:
        for partition in sorted(runs):
            _merge_run(lake, partition)

    parse_lines = partial(publish_records, lake, runs)
    if progress:
        parse_lines = partial(progress.once, parse_lines, lake.records)
    run_concurrently(lake.spark, parse_lines, merge_each_snapshot)


def _read_snapshot(lake: Lakehouse, run: str) -> DataFrame:
    return lake.snapshots.read([run]).withColumn("run_date", F.to_date("partition"))


def _upsert_snapshot(dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
    return apply_upsert(
        dimension, scd2.build_upsert_rows(dimension, snapshot), scd2.VERSION_KEY
    )


def _merge_run(lake: Lakehouse, run: str) -> None:
    """Merge a run's snapshot. A corrected run is restated without names from later runs."""
    snapshot = _read_snapshot(lake, run)
    if not lake.dimension.versions.has(run):
        merge_snapshots(lake.dimension, snapshot, label=run)
    elif not scd2.build_upsert_rows(
        dim_as_of_run := lake.dimension_after(run), snapshot
    ).isEmpty():
        merge_snapshots(lake.dimension, snapshot)
        lake.restated_dimension.replace(
            _upsert_snapshot(dim_as_of_run, snapshot), label=run
        )


def publish_gold(
    lake: Lakehouse, runs: Sequence[str], years: Sequence[int] | None = None
) -> None:
    """Build each run's mart from its records, its sensor pairs and the dimension as of that run."""
    tasks = (
        partial(_publish_mart, lake, run, lake.dimension_after(run), years)
        for run in runs
    )
    run_concurrently(lake.spark, *tasks)


def _publish_mart(
    lake: Lakehouse, run: str, dimension: DataFrame, years: Sequence[int] | None
) -> None:
    pairs = deduplicate_pairs(lake.sensor_lists.read([run]))
    lake.mart.publish(
        build_failure_mart(lake.records.read([run]), pairs, dimension, years), run
    )


def merge_snapshots(
    dimension: VersionedTable,
    snapshots: DataFrame,
    tracked_cols: Sequence[str] = (),
    label: str = "",
) -> None:
    """Upsert snapshots into the SCD2 dimension; see `scd2.build_upsert_rows` for the rules.

    If `tracked_cols` is set, a high-water mark per id is stored alongside the dimension, so that
    subsequent calls still treat a row older than a skipped one as late-arriving.
    """
    watermark_schema = schemas.table(
        equipment_id=schemas.TEXT, updated_at_dt=schemas.TIMESTAMP
    )
    watermarks = dimension.beside("delivered", watermark_schema)
    changes = scd2.build_upsert_rows(
        dimension.read(), snapshots, tracked_cols, watermarks.read()
    )
    dimension.upsert(changes, scd2.VERSION_KEY, label)
    if tracked_cols:
        timestamps = (
            watermarks.read()
            .unionByName(snapshots.select(watermark_schema.names))
            .dropna()
        )
        max_updated_at = F.max("updated_at_dt").alias("updated_at_dt")
        watermarks.replace(timestamps.groupBy("equipment_id").agg(max_updated_at))


def publish_validated(lake: Lakehouse, lines: DataFrame) -> None:
    """Write valid lines to the silver log and quarantine the rest, overwriting their partitions."""
    runs = list_run_dates(lines)
    run_concurrently(
        lake.spark,
        partial(publish_deliveries, lake.records, sound_records(lines), runs),
        partial(publish_deliveries, lake.quarantine, rejected_lines(lines), runs),
    )
