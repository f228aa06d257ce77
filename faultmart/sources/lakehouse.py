"""The bronze, silver and gold tables under one storage root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultmart import schemas
from faultmart.sources.catalog import CatalogEntry, create_database
from faultmart.sources.folders import Folder
from faultmart.sources.partitioned import PartitionedTable
from faultmart.sources.scratch import create_scratch_folder
from faultmart.sources.versioned import VersionedTable

LAYERS = ("bronze", "silver", "gold")


def resolve_storage_root(spark: SparkSession, root: str | None) -> str:
    """Return the fully qualified root path, defaulting to a new scratch folder."""
    return (
        Folder(spark, root) if root else create_scratch_folder(spark, "lakehouse")
    ).path


class Lakehouse:
    """Tables stored at `<root>/<layer>/<table>`, or in a scratch folder if no root is given.

    If `database` is set, `create_layer` registers a layer's tables in the catalog under their own
    names. The bronze log uses `equipment_failure_sensors_raw` to avoid clashing with the silver log.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = resolve_storage_root(spark, root)
        self.database = database

        log_name = "equipment_failure_sensors"
        self.snapshots = self._by_run("bronze", "equipment", schemas.EQUIPMENT)
        self.sensor_lists = self._by_run(
            "bronze", "equipment_sensors", schemas.SENSOR_PAIR
        )
        self.lines = self._by_run(
            "bronze", log_name, schemas.LOG_LINE, sql_name=f"{log_name}_raw"
        )
        self.records = self._by_run("silver", log_name, schemas.RECORD)
        self.mart = self._by_run("gold", "equipment_failure_mart", schemas.MART)
        self.dimension = VersionedTable(
            spark,
            f"{self.root}/silver/dim_equipment",
            schemas.DIMENSION,
            self._entry("dim_equipment"),
        )
        self.restated_dimension = self.dimension.beside("restated", schemas.DIMENSION)
        self.archive = VersionedTable(
            spark, f"{self.root}/archive/{log_name}", schemas.DAILY_TOTALS
        )
        rejected_schema = schemas.table(schemas.REJECTED_LINE, schemas.AUDIT)
        self.quarantine = PartitionedTable(
            spark, f"{self.root}/quarantine/{log_name}", rejected_schema
        )

    def dimension_after(self, run: str) -> DataFrame:
        """Return the dimension as of a run, restated with later corrections if there are any."""
        is_restated = self.restated_dimension.versions.has(run)
        return (self.restated_dimension if is_restated else self.dimension).read(run)

    def tables(self, layer: str) -> dict[str, PartitionedTable | VersionedTable]:
        """Return the layer's tables, keyed by name."""
        tables_by_layer = {
            "bronze": (self.snapshots, self.sensor_lists, self.lines),
            "silver": (self.dimension, self.records),
            "gold": (self.mart,),
        }
        return {
            table.path.rpartition("/")[2]: table for table in tables_by_layer[layer]
        }

    def create_tables(self) -> None:
        """Create the catalog tables for all three layers."""
        for layer in LAYERS:
            self.create_layer(layer)

    def create_layer(self, layer: str) -> None:
        """Create the database if needed and register the layer's tables over any existing data."""
        self._require_database()
        create_database(self.spark, self.database, f"{self.root}/managed")
        for table in self.tables(layer).values():
            table.register()

    def drop_layer(self, layer: str) -> None:
        """Drop the layer's tables from the catalog, keeping their data files."""
        self._require_database()
        for table in self.tables(layer).values():
            table.entry.drop()

    def _require_database(self) -> None:
        if not self.database:
            raise ValueError("catalog tables need a database")

    def _entry(self, name: str) -> CatalogEntry | None:
        return CatalogEntry(self.spark, self.database, name) if self.database else None

    def _by_run(
        self,
        layer: str,
        name: str,
        data_schema: StructType,
        sql_name: str | None = None,
    ) -> PartitionedTable:
        schema = schemas.table(data_schema, schemas.AUDIT)
        entry = self._entry(sql_name or name)
        return PartitionedTable(
            self.spark, f"{self.root}/{layer}/{name}", schema, entry
        )
