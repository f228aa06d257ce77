"""Readers for the raw files of one delivery. Schemas are declared, never inferred."""

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart import schemas
from faultmart.functions.clock import timestamp_literal
from faultmart.sources.folders import Folder

_HEADER_BYTES = 64
# JSON allows this control character only in escaped form.
_INVALID_JSON_CHAR = "\x01"


def read_equipment(spark: SparkSession, path: str, exported_at: datetime) -> DataFrame:
    """Read equipment from JSON files that each hold one array; numeric ids are read as strings.

    A missing `updated_at_dt` defaults to `exported_at` rather than the current time, so that a
    rerun derives the same surrogate keys. A malformed file fails the read.
    """
    # Read each file as a single record. With `multiLine`, Spark would re-read several kilobytes of
    # the file to get the text of each numeric id.
    equipment_df = spark.read.json(
        path, schemas.EQUIPMENT, lineSep=_INVALID_JSON_CHAR, mode="FAILFAST"
    )
    return equipment_df.withColumn(
        "updated_at_dt",
        F.coalesce("updated_at_dt", timestamp_literal(exported_at.isoformat())),
    )


def read_sensor_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read equipment-sensor pairs from RFC 4180 CSV files; empty ids are read as null.

    The read fails if a header does not match the schema's column names and order. Each file must
    use its header's line ending throughout.
    """
    options = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'}
    autodetect_df = spark.read.csv(path, schemas.SENSOR_PAIR, **options)
    files = (Folder(spark, unquote(uri)) for uri in autodetect_df.inputFiles())
    if not (
        crlf_uris := [file.uri for file in files if _first_line_ends_with_crlf(file)]
    ):
        return autodetect_df
    # When Spark auto-detects CRLF line endings, it also converts CRLF in quoted fields to LF.
    crlf_df = spark.read.csv(path, schemas.SENSOR_PAIR, lineSep="\r\n", **options)
    is_crlf = F.col("_metadata.file_path").isin(crlf_uris)
    return crlf_df.filter(is_crlf).union(autodetect_df.filter(~is_crlf))


def _first_line_ends_with_crlf(file: Folder) -> bool:
    return file.first_bytes(_HEADER_BYTES).partition(b"\n")[0].endswith(b"\r")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, including blank lines. Accepts CRLF, CR and LF line endings."""
    return spark.read.schema(schemas.LOG_LINE).text(path)
