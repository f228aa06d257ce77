"""Helpers for building small test rows and tables."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultmart import schemas
from faultmart.sources.inputs import INPUT_SCHEMAS

at = datetime.fromisoformat
day = date.fromisoformat

OPEN_VALID_TO = at("2099-01-01 12:00:00")


def reading(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def make_record(
    time, sensor="1", level="ERROR", temperature=1, vibration=1, run="2020-07-01"
) -> tuple:
    """Build a failure history row."""
    time = at(time) if isinstance(time, str) else time
    return time, level, sensor, reading(temperature), reading(vibration), at(run), run


def make_version(
    surrogate_key, equipment_id, start, end=None, name="pump", group="A"
) -> tuple:
    """Build an SCD Type 2 dimension row, which is current unless `end` is given."""
    valid_to = at(end) if end else OPEN_VALID_TO
    return (
        surrogate_key,
        equipment_id,
        name,
        group,
        at(end or start),
        end is None,
        at(start),
        valid_to,
    )


def line(
    time="2020-09-4 7:5:31",
    sensor="1",
    level="ERROR",
    temperature="1.5",
    vibration="-2",
) -> str:
    """Build a raw log line."""
    readings = f"(temperature\t{temperature}, vibration\t{vibration})"
    return f"[{time}]\t{level}\tsensor[{sensor}]:\t{readings}"


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame. `schema` is a StructType, a DDL string or an input table name."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def history(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "failure_history", rows)


def pairs(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.SENSOR_PAIR, list(rows))


def write_inputs(folder: Path, files: int = 1, **tables: list[tuple]) -> str:
    """Write each input table to `folder` as `files` Parquet files. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for file_index in range(files):
            rows = tables.get(name, [])[file_index::files]
            pq.write_table(
                _to_arrow_table(rows, schema), table_dir / f"part-{file_index}.parquet"
            )
    return str(folder)


def write_source(folder: Path) -> str:
    """Write raw source files with two equipment records, three sensors and five log lines."""
    equipment = [
        {"equipment_id": 1, "name": "pump", "group_name": "A"},
        {"equipment_id": 2, "name": "fan", "group_name": "B"},
    ]
    lines = [
        *(
            line("2020-07-4 7:5:31", "7", temperature=value)
            for value in ("3", "3", "err")
        ),
        line("2019/12/31", "8", "WARNING"),
        "collector restarted",
    ]
    files = {
        "equipment/equipment.json": json.dumps(equipment, indent=2),
        "equipment_sensors/sensors.csv": "equipment_id,sensor_id\n1,7\n2,8\n2,9\n",
        "equipment_failure_sensors/log.txt": "".join(f"{text}\r\n" for text in lines),
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)
