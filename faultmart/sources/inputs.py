"""Access to the input tables that jobs read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultmart import schemas
from faultmart.operators.attribution import get_latest_pairs

INPUT_SCHEMAS: dict[str, StructType] = {
    "equipment": schemas.table(schemas.EQUIPMENT, run_date=schemas.DATE),
    "equipment_sensors": schemas.table(schemas.SENSOR_PAIR, run_date=schemas.DATE),
    "failure_log": schemas.table(schemas.LOG_LINE, run_date=schemas.DATE),
    "dim_equipment": schemas.DIMENSION,
    "failure_history": schemas.table(schemas.RECORD, schemas.AUDIT),
    "sensor_list_history": schemas.table(schemas.SENSOR_PAIR, run_date=schemas.DATE),
    "repairs": schemas.REPAIR,
}


@dataclass(frozen=True)
class Inputs:
    """Seven Parquet tables, each a file or folder named `<table>.parquet`.

    Three hold pending deliveries, identified by `run_date`. Three hold the output of earlier runs,
    and one holds the workshop's repair records. A job requires only the tables it reads.
    """

    spark: SparkSession
    folder: str

    @property
    def snapshots(self) -> DataFrame:
        """Incoming equipment snapshots."""
        return self.read("equipment")

    @property
    def sensor_lists(self) -> DataFrame:
        """Incoming equipment-sensor pairs; each delivery is a full snapshot of the fleet."""
        return self.read("equipment_sensors")

    @property
    def pairs(self) -> DataFrame:
        """The distinct equipment-sensor pairs in the latest sensor list."""
        return get_latest_pairs(self.sensor_lists)

    @property
    def lines(self) -> DataFrame:
        """Incoming raw log lines."""
        return self.read("failure_log")

    @property
    def dimension(self) -> DataFrame:
        """The stored SCD Type 2 equipment dimension."""
        return self.read("dim_equipment")

    @property
    def history(self) -> DataFrame:
        """The stored failure records."""
        return self.read("failure_history")

    @property
    def all_sensor_lists(self) -> DataFrame:
        """The union of historical and incoming sensor lists."""
        return self.read("sensor_list_history").unionByName(self.sensor_lists)

    @property
    def repairs(self) -> DataFrame:
        """The workshop's repair records, one per serviced part."""
        return self.read("repairs")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
