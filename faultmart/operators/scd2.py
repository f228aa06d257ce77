"""Merge equipment snapshots into the SCD Type 2 dimension.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Any number of deliveries
is merged in one pass, with the same result as merging them sequentially in `run_date` order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import timestamp_literal
from faultmart.operators.deliveries import build_delivery_calendar
from faultmart.operators.joins import Lookup
from faultmart.schemas import DIMENSION, TIMESTAMP
from faultmart.sources.scratch import materialize

# Sentinel `valid_to` for versions that are still open.
OPEN_VALID_TO = "2099-01-01 12:00:00"

VERSION_KEY = ("equipment_sk",)
ATTRIBUTES = ("name", "group_name")


def surrogate_key() -> Column:
    """Return the MD5 of `equipment_id` concatenated with `valid_from`, stable across replays."""
    return F.md5(F.concat("equipment_id", F.col("valid_from").cast("string")))


def version_end_columns(closed_at: Column) -> dict[str, Column]:
    """Return the columns that close a version at `closed_at`, or leave it open if that is null."""
    return {
        "updated_at_dt": F.coalesce(closed_at, "valid_from"),
        "current": closed_at.isNull(),
        "valid_to": F.coalesce(closed_at, timestamp_literal(OPEN_VALID_TO)),
    }


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the latest row per delivery and non-null id, breaking ties by max name, then group."""
    return (
        snapshots.dropna(subset=["equipment_id"])
        .groupBy("run_date", "equipment_id")
        .agg(F.max(F.struct("updated_at_dt", *ATTRIBUTES)).alias("row"))
        .select("run_date", "equipment_id", "row.*")
    )


def _find_new_versions(
    dimension: DataFrame,
    snapshots: DataFrame,
    tracked: Sequence[str],
    processed_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the snapshot rows that open a version, each with the `next` such row for its id."""
    if processed_rows is not None:
        dimension = dimension.unionByName(processed_rows, allowMissingColumns=True)
    values = F.struct(*(tracked or ATTRIBUTES))
    stored_state = dimension.groupBy("equipment_id").agg(
        F.max("updated_at_dt").alias("stored_until"),
        F.count_if("current").alias("open_versions"),
        F.max(F.when(F.col("current"), values)).alias("open_values"),
    )
    # After `deduplicate_snapshots`, this window holds at most one row per delivery.
    delivery_window = Window.partitionBy("equipment_id").orderBy("run_date")
    preceding = delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    updates = (
        deduplicate_snapshots(snapshots)
        .join(stored_state, "equipment_id", "left")
        .withColumn(
            "known_until",
            F.greatest("stored_until", F.max("updated_at_dt").over(preceding)),
        )
        .filter("known_until IS NULL OR updated_at_dt > known_until")
    )
    if tracked:
        stored_values = F.when(F.col("open_versions") == 1, F.col("open_values"))
        previous = F.coalesce(F.lag(values).over(delivery_window), stored_values)
        updates = updates.withColumn("unchanged", values.eqNullSafe(previous)).filter(
            "NOT unchanged"
        )
    new_versions = updates.select(
        "run_date",
        "equipment_id",
        *ATTRIBUTES,
        F.col("updated_at_dt").alias("valid_from"),
        (F.zeroifnull("open_versions") > 0).alias("was_open"),
        (F.row_number().over(delivery_window) == 1).alias("is_first"),
        F.lead(F.struct("run_date", "updated_at_dt"))
        .over(delivery_window)
        .alias("next"),
    )
    return materialize(new_versions.withColumn("equipment_sk", surrogate_key()))


def _close_superseded_versions(
    dimension: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Close stored current versions at their id's first new version, and add its `run_date`."""
    first_versions = new_versions.filter("is_first").select(
        "equipment_id", "run_date", F.col("valid_from").alias("closed_at")
    )
    superseded = dimension.filter("current").join(first_versions, "equipment_id")
    return superseded.withColumns(version_end_columns(F.col("closed_at")))


def build_upsert_rows(
    dimension: DataFrame,
    snapshots: DataFrame,
    tracked: Sequence[str] = (),
    processed_rows: DataFrame | None = None,
) -> DataFrame:
    """Build the rows to upsert on `equipment_sk` to apply the snapshots to the dimension.

    A row opens a version and closes its id's current ones if it is newer than everything stored or
    delivered earlier for that id. Late-arriving rows are thus skipped and the merge is idempotent.
    If `tracked` is set, rows that change none of those columns are also skipped. They aren't stored
    in the dimension, so later calls need their id and `updated_at_dt` in `processed_rows`.
    """
    new_versions = _find_new_versions(dimension, snapshots, tracked, processed_rows)
    inserts = new_versions.withColumns(version_end_columns(F.col("next.updated_at_dt")))
    updates = _close_superseded_versions(dimension, new_versions)
    return inserts.select(DIMENSION.names).unionByName(updates.select(DIMENSION.names))


def build_change_feed(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build each delivery's dimension changes as `net_new`, `new_version` and `closed` rows."""
    new_versions = _find_new_versions(dimension, snapshots, ())
    is_net_new = F.col("is_first") & ~F.col("was_open")
    open_event = F.struct(
        F.col("run_date").alias("day"),
        F.when(is_net_new, "net_new").otherwise("new_version").alias("change_type"),
        F.lit(None).cast(TIMESTAMP).alias("closed_at"),
    )
    close_event = F.struct(
        F.col("next.run_date").alias("day"),
        F.lit("closed").alias("change_type"),
        F.col("next.updated_at_dt").alias("closed_at"),
    )
    new_version_events = (
        new_versions.select("*", F.inline(F.array(open_event, close_event)))
        .filter("day IS NOT NULL")
        .withColumns(
            {"run_date": F.col("day")} | version_end_columns(F.col("closed_at"))
        )
    )
    superseded = _close_superseded_versions(dimension, new_versions).withColumn(
        "change_type", F.lit("closed")
    )
    columns = ["run_date", "change_type", *DIMENSION.names]
    return new_version_events.select(columns).unionByName(superseded.select(columns))


def close_missing_equipment(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Close and return the current versions of equipment missing from the latest snapshot.

    Each version ends at the start of the first delivery after its id was last seen, but never
    before its `valid_from`.
    """
    last_seen = (
        snapshots.groupBy("equipment_id")
        .agg(F.max("run_date").alias("run_date"))
        .join(build_delivery_calendar(snapshots), "run_date")
    )
    first_run_date = snapshots.select(F.min("run_date")).scalar()
    missing_since = F.when(F.isnull("run_date"), first_run_date).otherwise(
        F.col("next_run_date")
    )
    return (
        Lookup(last_seen, "equipment_id")
        .join_to(dimension.filter("current"), "left")
        .withColumn("missing_since", missing_since.cast(TIMESTAMP))
        .filter("missing_since IS NOT NULL")
        .withColumns(version_end_columns(F.greatest("missing_since", "valid_from")))
        .select(DIMENSION.names)
    )
