"""Schemas of the input, bronze, silver and gold tables.

IDs are strings and are compared exactly. Timestamps are wall-clock times without a time zone, as
logged by the sensors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
COUNT = LongType()
READING = DecimalType(18, 2)
READING_SUM = DecimalType(28, 2)


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EQUIPMENT = table(
    equipment_id=TEXT, name=TEXT, group_name=TEXT, updated_at_dt=TIMESTAMP
)
SENSOR_PAIR = table(equipment_id=TEXT, sensor_id=TEXT)
LOG_LINE = table(value=TEXT)
REJECTED_LINE = table(LOG_LINE, reason=TEXT)
RECORD = table(
    created_at_dt=TIMESTAMP,
    log_level=TEXT,
    sensor_id=TEXT,
    temperature=READING,
    vibration=READING,
)
DIMENSION = table(
    table(equipment_sk=TEXT),
    EQUIPMENT,
    current=BOOLEAN,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
MART = table(
    equipment_id=TEXT,
    sensor_id=TEXT,
    log_level=TEXT,
    created_at_dt=DATE,
    equipment_name=TEXT,
    group_name=TEXT,
    count=IntegerType(),
    avg_temperature=READING,
    avg_vibration=READING,
)
REPAIR = table(
    repair_id=COUNT,
    equipment_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    part=TEXT,
)
DAILY_TOTALS = table(
    sensor_id=TEXT,
    log_level=TEXT,
    day=DATE,
    records=COUNT,
    temperature_readings=COUNT,
    vibration_readings=COUNT,
    temperature_sum=READING_SUM,
    vibration_sum=READING_SUM,
)

# Audit columns added to published rows: the load time and the run that loaded them.
AUDIT = table(etl_inserted=TIMESTAMP, partition=TEXT)

MEASURES = ("temperature", "vibration")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. All must exist in `df`."""
    return df.selectExpr([_cast_to_field(f"`{field.name}`", field) for field in schema])


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .selectExpr([_cast_to_field("NULL", field) for field in schema])
        .filter("false")
    )


def _cast_to_field(expression: str, field: StructField) -> str:
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS `{field.name}`"
