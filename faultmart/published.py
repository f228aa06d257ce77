"""Reports on the published mart, which is looked up by name in the catalog."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart.analytics import reports
from faultmart.sources.catalog import CatalogEntry

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "main": reports.main_reports,
    "levels": reports.by_level,
    "equipment": reports.by_equipment,
    "groups": reports.by_group,
    "groups-per-sensor": reports.per_sensor_by_group,
    "groups-per-period": reports.average_per_period,
    "top-sensors": reports.top_sensors,
    "sensor-ranks": reports.sensor_ranks,
    "cube": reports.summary_cube,
}


def report(
    spark: SparkSession,
    database: str,
    name: str = "main",
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """One of the `REPORTS` on the database's `equipment_failure_mart`, by default on all its runs.

    Equipment counts under the name and group that each run has stored for it.
    """
    mart_df = spark.table(CatalogEntry(spark, database, "equipment_failure_mart").name)
    return REPORTS[name](
        mart_df.filter(F.col("partition").isin(*partitions)) if partitions else mart_df
    )
