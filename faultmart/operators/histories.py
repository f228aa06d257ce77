"""Rebuild and compact SCD Type 2 history, and detect group changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.functions.clock import time_bucket
from faultmart.operators.ordered import (
    collapse_runs,
    running_max,
    running_min,
    prefix_scan,
)
from faultmart.operators.scd2 import ATTRIBUTES, version_end_columns, surrogate_key
from faultmart.schemas import DATE, DIMENSION

# Sort order of each equipment's versions. If versions overlap, the later one takes precedence.
VERSION_ORDER = ("valid_from", "equipment_sk")


def rebuild_history(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one version per equipment ID and timestamp in either input, with no gaps or overlaps.

    Duplicates are resolved by keeping the latest `run_date`; any delivered row takes precedence
    over a version with no `run_date`. The output retains this column so it can be rebuilt again.
    """
    if "run_date" not in versions.columns:
        versions = versions.withColumn("run_date", F.lit(None).cast(DATE))
    columns = ["equipment_id", "valid_from", "run_date", *ATTRIBUTES]
    incoming_df = snapshots.withColumnRenamed("updated_at_dt", "valid_from")
    deduplicated_df = (
        versions.select(columns)
        .unionByName(incoming_df.select(columns).dropna(subset=["equipment_id"]))
        .groupBy("equipment_id", "valid_from")
        .agg(F.max(F.struct("run_date", *ATTRIBUTES)).alias("row"))
        .select("equipment_id", "valid_from", "row.*")
    )
    intervals_df = prefix_scan(
        deduplicated_df,
        ["equipment_id"],
        ["valid_from"],
        {"next_from": running_min("valid_from")},
        block=time_bucket("valid_from", timedelta(seconds=1)),
        reverse=True,
    )
    history_df = intervals_df.withColumns(
        {"equipment_sk": surrogate_key()} | version_end_columns(F.col("next_from"))
    )
    return history_df.select(*DIMENSION.names, "run_date")


def compact(dimension: DataFrame) -> DataFrame:
    """Merge contiguous versions with identical attributes into a single version."""

    def can_merge(previous: Column, version: Column) -> Column:
        is_contiguous = ~previous["current"] & (
            previous["valid_to"] == version["valid_from"]
        )
        same_name = previous["name"].eqNullSafe(version["name"])
        return (
            is_contiguous
            & same_name
            & previous["group_name"].eqNullSafe(version["group_name"])
        )

    return collapse_runs(dimension, ["equipment_id"], VERSION_ORDER, can_merge).select(
        "first.equipment_sk",
        "equipment_id",
        "first.name",
        "first.group_name",
        "last.updated_at_dt",
        "last.current",
        "first.valid_from",
        "last.valid_to",
        F.col("length").alias("versions_merged"),
    )


def find_group_changes(dimension: DataFrame) -> DataFrame:
    """Return the versions whose group differs from the previous version's."""
    versions = dimension.select("equipment_id", *VERSION_ORDER, "group_name")
    previous = running_max(F.struct(*VERSION_ORDER, "group_name"))
    return (
        prefix_scan(versions, ["equipment_id"], VERSION_ORDER, {"previous": previous})
        .filter(
            "previous IS NOT NULL AND previous.group_name IS DISTINCT FROM group_name"
        )
        .select(
            "equipment_sk",
            "equipment_id",
            F.col("valid_from").alias("moved_at"),
            F.col("previous.group_name").alias("old_group"),
            F.col("group_name").alias("new_group"),
        )
    )
