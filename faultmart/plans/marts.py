"""Jobs that build and maintain the gold failure mart."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultmart.analytics import fleet
from faultmart.etl import merge_snapshots
from faultmart.live_tables import live_table
from faultmart.operators import mart
from faultmart.operators.attribution import resolve_sensor_owners
from faultmart.operators.deliveries import filter_by_run_date, list_run_dates
from faultmart.operators.log_parser import parse_log
from faultmart.operators.point_in_time import (
    build_failure_mart_as_of,
    build_failure_mart_by_assignment,
)
from faultmart.schemas import MART, RECORD
from faultmart.session import run_concurrently
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import Lakehouse, resolve_storage_root
from faultmart.sources.scratch import materialize


def _resolve_partition(root: str | None, partition: str | None) -> str:
    if root and not partition:
        raise ValueError(
            f"name the partition to publish, or one under {root} may be overwritten"
        )
    return partition or "history"


def _publish(lake: Lakehouse, rows: DataFrame, partition: str) -> DataFrame:
    if lake.database:
        lake.create_layer("gold")
    lake.mart.publish(rows, partition)
    return lake.mart.read([partition]).select(MART.names)


def gold_failure_mart(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    partition: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build and publish the failure mart from all stored records.

    Reports query the mart instead of the log. It has one row per equipment, sensor, log level and
    day, with the equipment's current name and group. `partition` is required when `root` is set.
    If `database` is set, the partition is immediately queryable from SQL.
    """
    inputs = Inputs(spark, data_dir)
    mart_df = mart.build_failure_mart(inputs.history, inputs.pairs, inputs.dimension)
    return _publish(
        Lakehouse(spark, root, database), mart_df, _resolve_partition(root, partition)
    )


def gold_mart_for_years(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    partition: str | None = None,
    database: str | None = None,
    years: Sequence[int] = (2019,),
) -> DataFrame:
    """Publish the mart for the given event years from stored records and late-arriving log lines.

    Use this to finalize a past year, since its lines keep arriving long after it ends.
    """
    inputs = Inputs(spark, data_dir)
    late_records = parse_log(inputs.lines).select(RECORD.names)
    records = inputs.history.select(RECORD.names).unionByName(late_records)
    mart_df = mart.build_failure_mart(records, inputs.pairs, inputs.dimension, years)
    return _publish(
        Lakehouse(spark, root, database), mart_df, _resolve_partition(root, partition)
    )


def mart_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with each equipment's name and group as of the failure's event time.

    The standard mart attributes all past failures to the current group. This point-in-time mart is
    unaffected when equipment is later renamed or moved. If dimension versions overlap, the one with
    the latest start is used.
    """
    inputs = Inputs(spark, data_dir)
    return build_failure_mart_as_of(inputs.history, inputs.pairs, inputs.dimension)


def mart_by_assignment_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart using the sensor-to-equipment assignment in effect on each failure's date.

    The standard mart reattributes a sensor's entire history when it is reassigned. Here each day
    uses the latest sensor list on or before that day, so a new list never changes earlier days.
    """
    inputs = Inputs(spark, data_dir)
    return build_failure_mart_by_assignment(
        inputs.history, inputs.all_sensor_lists, inputs.dimension
    )


def mart_incremental_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally merge unprocessed deliveries into a mart initialized from the stored records.

    Earlier records are not reread, but the result matches a full rebuild: late-arriving lines are
    assigned to their event dates and means stay exact. Each delivery's aggregates are appended to
    `running_failure_mart`, whose view sums them with existing rows that have the same key.
    """
    inputs = Inputs(spark, data_dir)
    sensor_owners = materialize(resolve_sensor_owners(inputs.pairs, inputs.dimension))
    running_mart = live_table(
        spark, resolve_storage_root(spark, root), "running_failure_mart"
    )
    parsed_records = parse_log(inputs.lines)
    deliveries = {
        run_date: filter_by_run_date(parsed_records, run_date)
        for run_date in list_run_dates(inputs.lines)
    }
    for label, records in ({"history": inputs.history} | deliveries).items():
        running_mart.append(
            mart.with_means(mart.aggregate_by_mart_key(records, sensor_owners)), label
        )
    return running_mart.read().select(MART.names)


def mart_restatement(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    partition: str | None = None,
) -> DataFrame:
    """Publish the mart, restate it after merging the snapshots, and return the changed totals.

    A new name or group changes figures that were already reported. The result lists each equipment,
    name and group whose total differs, so that downstream consumers can be notified.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    partition = _resolve_partition(root, partition)

    def update_dimension() -> DataFrame:
        lake.dimension.start_from(inputs.dimension)
        merge_snapshots(lake.dimension, inputs.snapshots)
        return lake.dimension.read()

    mart_df = mart.build_failure_mart(inputs.history, inputs.pairs, inputs.dimension)
    published_df, dimension = run_concurrently(
        spark, partial(_publish, lake, mart_df, partition), update_dimension
    )
    previous_totals = materialize(fleet.equipment_failure_totals(published_df))
    restated_df = mart.restate_mart(
        published_df,
        resolve_sensor_owners(inputs.pairs, inputs.dimension),
        resolve_sensor_owners(inputs.pairs, dimension),
    )
    return fleet.diff_equipment_totals(
        previous_totals,
        fleet.equipment_failure_totals(_publish(lake, restated_df, partition)),
    )
