"""Retention: aggregate expired silver records into an archive of daily totals, then delete them.

Each archive version has a manifest of its silver source files and cutoff time. Deletion replaces
those files, so if a listed file still exists, the job was interrupted between the two steps. That
file's expired records are then deleted without being archived again.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.functions.clock import day_of, timestamp_literal
from faultmart.operators.joins import Lookup
from faultmart.operators.mart import record_aggregates
from faultmart.sources.lakehouse import Lakehouse

_ARCHIVE_KEY = ["sensor_id", "log_level", "day"]
_FILE_KEY = ["partition", "file"]
_MANIFEST_SCHEMA = schemas.table(
    partition=schemas.TEXT, file=schemas.TEXT, archived_before=schemas.TIMESTAMP
)


def compute_daily_totals(records: DataFrame) -> DataFrame:
    """Compute record counts, reading counts and reading sums per sensor, log level and day."""
    grouped = records.withColumn("day", day_of("created_at_dt")).groupBy(_ARCHIVE_KEY)
    totals = grouped.agg(F.count("*").alias("records"), *record_aggregates())
    return schemas.conform(totals, schemas.DAILY_TOTALS)


def apply_retention(lake: Lakehouse, cutoff: date) -> None:
    """Archive and delete silver records with an event time before the cutoff, in any partition.

    Records with a null event time are retained. One scan of the timestamps finds the partitions
    with expired records, and only those are reread and rewritten. If interrupted, rerun this before
    anything else rewrites the silver log.
    """
    if not lake.records.partitions():
        return
    _resume_interrupted_deletion(lake)
    cutoff_ts = timestamp_literal(cutoff.isoformat())
    expired_df = _with_file_name(lake.records.read()).filter(
        F.col("created_at_dt") < cutoff_ts
    )
    manifest = Lookup(
        expired_df.select(*_FILE_KEY, cutoff_ts.alias("archived_before")).distinct(),
        *_FILE_KEY,
    )
    if not (partitions := _list_partitions(manifest.rows)):
        return
    next_version = lake.archive.versions.latest().number + 1
    manifest.rows.write.parquet(_manifest_path(lake, next_version), mode="overwrite")
    expired_df = expired_df.filter(
        F.col("partition").isin(partitions) | F.isnull("partition")
    )
    lake.archive.replace(
        _merge_with_archive(lake, expired_df), label=cutoff.isoformat()
    )
    _delete_archived(lake, manifest, partitions)


def compute_lifetime_totals(lake: Lakehouse) -> DataFrame:
    """Compute daily totals across the archive and the silver log, counting each record once.

    Records left in both tables by an interrupted retention run are not double-counted.
    """
    records = lake.records.read()
    if (manifest_df := _read_latest_manifest(lake)) is not None:
        records = _exclude_archived(records, Lookup(manifest_df, *_FILE_KEY))
    return _merge_with_archive(lake, records)


def _merge_with_archive(lake: Lakehouse, records: DataFrame) -> DataFrame:
    combined_df = lake.archive.read().unionByName(compute_daily_totals(records))
    sum_exprs = (
        F.sum(name).alias(name)
        for name in combined_df.columns
        if name not in _ARCHIVE_KEY
    )
    return schemas.conform(
        combined_df.groupBy(_ARCHIVE_KEY).agg(*sum_exprs), schemas.DAILY_TOTALS
    )


def _with_file_name(records: DataFrame) -> DataFrame:
    return records.withColumn("file", F.col("_metadata.file_name"))


def _manifest_path(lake: Lakehouse, version: int) -> str:
    return f"{lake.archive.path}/sources-{version}"


def _read_latest_manifest(lake: Lakehouse) -> DataFrame | None:
    if not (version := lake.archive.versions.latest().number):
        return None
    return lake.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        _manifest_path(lake, version)
    )


def _list_partitions(files_df: DataFrame) -> list[str | None]:
    return [name for (name,) in files_df.select("partition").distinct().collect()]


def _exclude_archived(records: DataFrame, manifest: Lookup) -> DataFrame:
    """Filter out silver records that the manifest marks as already archived."""
    is_archived = (F.col("created_at_dt") < F.col("archived_before")).eqNullSafe(True)
    return (
        manifest.join_to(_with_file_name(records), "left")
        .filter(~is_archived)
        .select(records.columns)
    )


def _delete_archived(
    lake: Lakehouse, manifest: Lookup, partitions: Sequence[str | None]
) -> None:
    if partition_names := [name for name in partitions if name is not None]:
        lake.records.replace(
            _exclude_archived(lake.records.read(partition_names), manifest),
            partition_names,
        )


def _resume_interrupted_deletion(lake: Lakehouse) -> None:
    """Rewrite partitions that still contain records covered by the latest archive version."""
    if (manifest_df := _read_latest_manifest(lake)) is None:
        return
    if partitions := _list_partitions(
        lake.records.files().join(manifest_df, _FILE_KEY, "left_semi")
    ):
        _delete_archived(lake, Lookup(manifest_df, *_FILE_KEY), partitions)
