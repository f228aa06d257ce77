"""Tables under `<root>/live`, maintained by streaming jobs and incremental loads."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from faultmart import schemas
from faultmart.analytics.incidents import INCIDENT_GAP
from faultmart.operators.mart import MART_KEY, READING_TOTALS
from faultmart.schemas import COUNT, DATE, TIMESTAMP, READING, TEXT
from faultmart.sources.appended import AppendedTable
from faultmart.sources.catalog import CatalogEntry
from faultmart.sources.lakehouse import resolve_storage_root

# Batches store sums and counts, so the means stay exact to two decimal places.
_MART_VIEW = f"""
    SELECT equipment_id, sensor_id, log_level, created_at_dt, equipment_name, group_name,
        int(sum(count)) AS count,
        try_divide(sum(temperature_sum)::DECIMAL(28, 2), sum(temperature_readings))::DECIMAL(18, 2)
            AS avg_temperature,
        try_divide(sum(vibration_sum)::DECIMAL(28, 2), sum(vibration_readings))::DECIMAL(18, 2)
            AS avg_vibration,
        sum(temperature_sum)::DECIMAL(28, 2) AS temperature_sum,
        sum(temperature_readings) AS temperature_readings,
        sum(vibration_sum)::DECIMAL(28, 2) AS vibration_sum,
        sum(vibration_readings) AS vibration_readings
    FROM {{rows}}
    GROUP BY {", ".join(MART_KEY)}
"""

# Each batch is sessionized separately, so merge incidents that are at most INCIDENT_GAP apart.
_INCIDENT_VIEW = f"""
    WITH paused AS (
        SELECT *, started_at - max(ended_at) OVER earlier AS pause
        FROM {{rows}}
        WINDOW earlier AS (
            PARTITION BY equipment_id ORDER BY started_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ),
    numbered AS (
        SELECT *,
            count_if(pause > INTERVAL '{INCIDENT_GAP.total_seconds()}' SECOND)
                OVER (PARTITION BY equipment_id ORDER BY started_at) AS incident
        FROM paused
    )
    SELECT equipment_id, min(started_at) AS started_at, max(ended_at) AS ended_at,
        sum(errors) AS errors,
        min_by(first_sensor, struct(started_at, first_sensor)) AS first_sensor
    FROM numbered
    GROUP BY equipment_id, incident
"""


class _TableDefinition(NamedTuple):
    schema: StructType
    view: str
    grouped_by: Sequence[str] = ()


def _define_upsert_table(
    schema: StructType, keys: Sequence[str], version_col: str
) -> _TableDefinition:
    """Define a table exposing the latest row per key; `version_col` must increase on updates."""
    view = f"""
        SELECT {", ".join(schema.names)}
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {version_col} DESC) AS age
            FROM {{rows}}
        )
        WHERE age = 1
    """
    return _TableDefinition(schema, view)


_MART_DEFINITION = _TableDefinition(
    schemas.table(schemas.MART, READING_TOTALS), _MART_VIEW, MART_KEY
)
_DEFINITIONS: dict[str, _TableDefinition] = {
    "running_failure_mart": _MART_DEFINITION,
    "live_failure_mart": _MART_DEFINITION,
    "live_dim_equipment": _define_upsert_table(
        schemas.table(schemas.DIMENSION, run_date=DATE, revision=COUNT),
        ["equipment_id", "equipment_sk"],
        "revision",
    ),
    "unique_lines": _TableDefinition(
        schemas.table(value=TEXT, created_at_dt=TIMESTAMP, sensor_id=TEXT),
        "SELECT value, created_at_dt, sensor_id FROM {rows}",
    ),
    "sensor_status": _define_upsert_table(
        schemas.table(
            sensor_id=TEXT,
            failures=COUNT,
            first_seen=TIMESTAMP,
            last_seen=TIMESTAMP,
            last_level=TEXT,
            last_temperature=READING,
            last_vibration=READING,
        ),
        ["sensor_id"],
        "failures",
    ),
    "burst_alerts": _define_upsert_table(
        schemas.table(
            equipment_id=TEXT,
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            errors=COUNT,
            sensors=COUNT,
        ),
        ["equipment_id", "window_start"],
        "errors",
    ),
    "incidents": _TableDefinition(
        schemas.table(
            equipment_id=TEXT,
            started_at=TIMESTAMP,
            ended_at=TIMESTAMP,
            errors=COUNT,
            first_sensor=TEXT,
        ),
        _INCIDENT_VIEW,
    ),
    "warned_errors": _define_upsert_table(
        schemas.table(
            sensor_id=TEXT,
            error_at=TIMESTAMP,
            warnings=COUNT,
            last_warning_at=TIMESTAMP,
        ),
        ["sensor_id", "error_at"],
        "warnings",
    ),
}
LIVE_TABLES = tuple(_DEFINITIONS)


def live_table(
    spark: SparkSession, root: str, name: str, database: str | None = None
) -> AppendedTable:
    """Return one of `LIVE_TABLES`. If `database` is set, it can be registered there as `name`."""
    entry = CatalogEntry(spark, database, name) if database else None
    path = f"{resolve_storage_root(spark, root)}/live/{name}"
    schema, view, group_keys = _DEFINITIONS[name]
    return AppendedTable(spark, path, schema, view, entry, group_keys)
