"""Attribute sensor data to the equipment each sensor is installed on.

Callers aggregate records by sensor before joining. A high-volume sensor therefore contributes only
a few rows per period to these joins and does not become a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.operators.deliveries import get_latest_delivery

OWNER_COLUMNS = ("equipment_id", "equipment_name", "group_name")


def deduplicate_pairs(sensor_list: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct equipment-sensor pairs, dropping null sensors but keeping null equipment."""
    pairs = sensor_list.select(*by, "equipment_id", "sensor_id")
    return pairs.filter("sensor_id IS NOT NULL").distinct()


def get_latest_pairs(sensor_lists: DataFrame) -> DataFrame:
    """Return the latest delivery's distinct pairs. Including older lists would inflate counts."""
    return deduplicate_pairs(get_latest_delivery(sensor_lists))


def join_to_equipment(sensor_totals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each row to all equipment its sensor is installed on."""
    return sensor_totals.join(pairs.filter("equipment_id IS NOT NULL"), "sensor_id")


def get_current_groups(dimension: DataFrame) -> DataFrame:
    """Return the distinct groups, including null, of each equipment's current versions."""
    return dimension.filter("current").select("equipment_id", "group_name").distinct()


def resolve_sensor_owners(
    pairs: DataFrame, dimension: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sensor and owner, with a null owner for pairs with no current version.

    `matches` is the join fan-out: the number of (pair, current version) combinations that resolve
    to the owner. Each record is counted that many times.
    """
    current_df = (
        dimension.filter("current")
        .groupBy("equipment_id", F.col("name").alias("equipment_name"), "group_name")
        .agg(F.count("*").alias("versions"))
    )
    return (
        pairs.withColumnRenamed("equipment_id", "listed_id")
        .join(current_df, F.col("listed_id") == F.col("equipment_id"), "left")
        .groupBy(*by, "sensor_id", *OWNER_COLUMNS)
        .agg(F.sum(F.coalesce("versions", F.lit(1))).alias("matches"))
    )


def attribute_to_owners(
    sensor_totals: DataFrame, owners: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join rows to sensor owners and scale `count` by `matches`; unmatched rows get a null owner."""
    matches = F.coalesce("matches", F.lit(1))
    attributed_df = sensor_totals.join(owners, [*by, "sensor_id"], "left")
    return attributed_df.withColumns(
        {"matches": matches, "count": F.col("count") * matches}
    )
