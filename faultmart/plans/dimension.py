"""Jobs that maintain the SCD Type 2 equipment dimension and track fleet changes over time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from faultmart import schemas
from faultmart.analytics import fleet
from faultmart.etl import merge_snapshots
from faultmart.operators import histories, scd2
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import Lakehouse
from faultmart.sources.versioned import VersionedTable


def _open_dimension_table(inputs: Inputs, root: str | None) -> VersionedTable:
    table = Lakehouse(inputs.spark, root).dimension
    table.start_from(inputs.dimension)
    return table


def silver_dimension_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge all snapshots, creating a version for each newer row, and return the full dimension.

    This lets reports show historical equipment names and groups. The latest row per id and delivery
    closes the id's current versions and opens a new one, even if no value changed.
    """
    inputs = Inputs(spark, data_dir)
    table = _open_dimension_table(inputs, root)
    merge_snapshots(table, inputs.snapshots)
    return table.read()


def dimension_changes_only(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tracked: Sequence[str] = scd2.ATTRIBUTES,
) -> DataFrame:
    """Merge all snapshots, creating a version only when a `tracked` column changes.

    Most rows in a full snapshot are unchanged, so this avoids adding new versions for the whole
    fleet on every run.
    """
    inputs = Inputs(spark, data_dir)
    table = _open_dimension_table(inputs, root)
    merge_snapshots(table, inputs.snapshots, tracked)
    return table.read()


def dimension_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the dimension rows that each delivery inserts or closes.

    A replica of the dimension stays in sync by upserting these rows on `equipment_sk`, in
    `run_date` order. The stored dimension isn't modified.
    """
    inputs = Inputs(spark, data_dir)
    return scd2.build_change_feed(inputs.dimension, inputs.snapshots)


def dimension_retire_missing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge all snapshots, then close the versions of equipment missing from the latest one.

    Snapshots have no delete markers, so decommissioned equipment would otherwise stay current
    indefinitely. Its version is closed at the first delivery after it was last seen.
    """
    inputs = Inputs(spark, data_dir)
    table = _open_dimension_table(inputs, root)
    merge_snapshots(table, inputs.snapshots)
    table.upsert(
        scd2.close_missing_equipment(table.read(), inputs.snapshots), scd2.VERSION_KEY
    )
    return table.read()


def dimension_rebuild_with_late_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the dimension to include late-arriving rows and repair inconsistent histories.

    Stored versions and delivered rows are treated as timestamped observations, from which each id's
    validity intervals are recomputed. Run it when `dimension_integrity_audit` reports violations.
    """
    inputs = Inputs(spark, data_dir)
    table = _open_dimension_table(inputs, root)
    table.replace(histories.rebuild_history(table.read(), inputs.snapshots))
    return table.read()


def dimension_compact_versions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the dimension by merging unchanged versions, storing `versions_merged` in its files.

    Only contiguous versions are merged, so gaps and overlaps are preserved. A merged version keeps
    the surrogate key of its earliest source version.
    """
    table = _open_dimension_table(Inputs(spark, data_dir), root)
    target = replace(
        table, schema=schemas.table(table.schema, versions_merged=schemas.COUNT)
    )
    target.replace(histories.compact(table.read()))
    return target.read()


def equipment_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment added, removed, renamed or regrouped between consecutive snapshots.

    Use it to review a delivery before merging: a spike in removals, for example, suggests an
    incomplete export. Rows include the old and new name and group.
    """
    return fleet.diff_snapshots(Inputs(spark, data_dir).snapshots)


def sensor_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of sensor-to-equipment assignments from the full sensor lists.

    Each row covers consecutive deliveries that list the pair. Use it to explain why failures moved
    from one equipment to another between two runs.
    """
    return fleet.assignment_history(Inputs(spark, data_dir).sensor_lists)


def group_monthly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failures per equipment by group and month, using the fleet as of month end.

    Raw totals favour small groups and jump when equipment moves. Dividing by fleet size, including
    equipment without failures, makes groups and months comparable.
    """
    inputs = Inputs(spark, data_dir)
    return fleet.monthly_failure_rate(inputs.history, inputs.pairs, inputs.dimension)


def group_move_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each equipment's failures in the 30 days before and after a group change.

    Returns one row per move, showing whether a change of crew or site reduced failures.
    """
    inputs = Inputs(spark, data_dir)
    return fleet.move_impact(inputs.history, inputs.pairs, inputs.dimension)
