"""Jobs that rewrite the stored failure records."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart import retention, schemas
from faultmart.analytics.quality import deduplicate_records
from faultmart.functions.clock import month_label
from faultmart.operators.log_parser import parse_log
from faultmart.operators.mart import build_mart_from_totals
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import Lakehouse, resolve_storage_root
from faultmart.sources.partitioned import PartitionedTable, with_audit_columns


class RowCountError(RuntimeError):
    """Raised when a rewritten table's row count doesn't match its source."""


def history_deduplicate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the deduplicated silver log, storing each record's `copies` count in its files.

    Duplicated and resent lines inflate every count. Records are duplicates if their timestamp,
    level, sensor and readings match. The first one loaded is kept in its original partition.
    """
    silver = Lakehouse(spark, root).records
    target = replace(silver, schema=schemas.table(silver.schema, copies=schemas.COUNT))
    history = Inputs(spark, data_dir).history
    runs = [run for (run,) in history.select("partition").distinct().collect()]
    target.replace(deduplicate_records(history).hint("rebalance", "partition"), runs)
    return target.read().select(target.schema.names)


def history_rewrite_by_event_month(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy the silver log into one partition per event month; return each month's control totals.

    Late-arriving records spread each month across many run partitions, so a single-month job would
    have to scan them all. The copy is validated against the source's row count. Small months get
    one file each, and large ones are written by many tasks.
    """
    history = Inputs(spark, data_dir).history
    table = PartitionedTable(
        spark,
        f"{resolve_storage_root(spark, root)}/silver/failures_by_event_month",
        schemas.table(history.schema, event_month=schemas.TEXT),
        partition_by="event_month",
    )
    with_month = history.withColumn("event_month", month_label("created_at_dt"))
    table.replace(
        with_month.hint("rebalance", "event_month"), partitions=list(table.partitions())
    )

    written = table.read()
    if (actual_count := written.count()) != (expected_count := history.count()):
        raise RowCountError(
            f"{table.path} holds {actual_count} rows instead of {expected_count}"
        )
    return written.groupBy("event_month").agg(
        F.count("*").alias("records"),
        F.count_distinct("partition").alias("source_partitions"),
        F.min("created_at_dt").alias("first_at"),
        F.max("created_at_dt").alias("last_at"),
        *(F.sum(name).alias(f"{name}_sum") for name in schemas.MEASURES),
    )


def history_apply_retention(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = date(2020, 1, 1),
) -> DataFrame:
    """Roll up silver records before `cutoff` by day; return the archive and silver daily totals.

    This limits the silver log's growth while preserving counts and means. A new root is first
    seeded with the stored records, and retention is applied immediately. The delivered lines are
    loaded next, and late-arriving ones are added to days that are already archived.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    if not lake.records.partitions():
        lake.records.replace(inputs.history)
        retention.apply_retention(lake, cutoff)
        lake.records.append(
            with_audit_columns(parse_log(inputs.lines), F.col("run_date"))
        )
    retention.apply_retention(lake, cutoff)
    archive = lake.archive.read().select(F.lit("archive").alias("store"), "*")
    return archive.union(
        retention.compute_daily_totals(lake.records.read()).select(F.lit("silver"), "*")
    )


def mart_from_archive_and_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the mart from all records ever loaded, including those archived as daily totals.

    The result matches a mart built from the original records, so retention doesn't affect reports.
    A root that has records is only read. A new one is first populated by `history_apply_retention`.
    """
    root = resolve_storage_root(spark, root)
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    if not lake.records.partitions():
        history_apply_retention(spark, data_dir, root)
    daily_totals = retention.compute_lifetime_totals(lake).withColumns(
        {
            "created_at_dt": F.col("day"),
            "count": F.expr("if(sensor_id IS NULL, 0, records)"),
        }
    )
    return build_mart_from_totals(daily_totals, inputs.pairs, inputs.dimension)
