"""Parse raw log lines into typed failure records. All steps are per-line and need no shuffle."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.functions import log_fields
from faultmart.schemas import MEASURES, RECORD

FIELDS_PER_RECORD = 6
ErrPolicy = Literal["zero", "null"]

# Matches the position before a prefix like `[2020-0` or `[2020/0`, except at the start of the line.
_RECORD_BOUNDARY_PATTERN = r"(?!\A)(?=\[\d{4}[-/]\d)"
_ERR_VALUES = {"zero": 0, "null": None}
# Fast path for the standard line format on days 1-28 of a month. Matching lines are always valid.
_VALID_LINE_FAST_PATTERN = (
    r"\A\[[12]\d{3}[-/](?:0?[1-9]|1[0-2])[-/](?:0?[1-9]|1\d|2[0-8])"
    r"(?: (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?\]\t[A-Z]++\tsensor\[\d++\]:"
    r"\t\(temperature\t-?\d{1,9}+\.\d\d, vibration\t-?\d{1,9}+\.\d\d\)\z"
)


def _with_columns_evaluated_once(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions.

    Catalyst inlines a projected expression into every downstream filter that uses it. A generator
    prevents this while still allowing predicate pushdown on the other columns.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(values)))


def _parse_fields(lines: DataFrame, err_value: int | None) -> DataFrame:
    """Add the record columns, along with the line's `_fields` and its readings as text."""
    fields = F.split("value", "\t", FIELDS_PER_RECORD + 1)
    time, level, sensor, _label, temperature, vibration = (
        F.get("_fields", index) for index in range(FIELDS_PER_RECORD)
    )
    text_cols = {
        "_time": log_fields.extract_time_text(time),
        "_temperature": log_fields.extract_temperature_text(temperature),
        "_vibration": log_fields.extract_vibration_text(vibration),
    }
    record_cols = {
        "created_at_dt": log_fields.to_time(F.col("_time")),
        "log_level": level,
        "sensor_id": log_fields.extract_sensor_digits(sensor),
        "temperature": log_fields.to_reading(F.col("_temperature"), err_value),
        "vibration": log_fields.to_reading(F.col("_vibration"), err_value),
    }
    return (
        _with_columns_evaluated_once(lines, {"_fields": fields})
        .withColumns(text_cols)
        .withColumns(record_cols)
    )


def parse_log(lines: DataFrame, err_policy: ErrPolicy = "zero") -> DataFrame:
    """Parse each line in `value` and add the five record columns; unparseable values are null.

    `err_policy` controls whether a reading of `err` becomes 0.00 or null. Fields after the sixth
    are ignored; call `split_concatenated_records` first to recover records that share a line.
    """
    if err_policy not in _ERR_VALUES:
        raise ValueError(f"err_policy must be 'zero' or 'null', not {err_policy!r}")
    return _parse_fields(lines, _ERR_VALUES[err_policy]).select(
        *lines.columns, *RECORD.names
    )


def parse_log_flagging_errs(lines: DataFrame) -> DataFrame:
    """Parse lines with `err` as null, flagging it in `temperature_is_err` and `vibration_is_err`."""
    flags = [
        (F.col(f"_{name}") == log_fields.ERR).alias(f"{name}_is_err")
        for name in MEASURES
    ]
    return _parse_fields(lines, None).select(*lines.columns, *RECORD.names, *flags)


def validate_log(lines: DataFrame) -> DataFrame:
    """Parse lines and add the first failed check as `reason`, which is null for valid lines."""
    reason = (
        F.when(F.col("value").rlike(r"\A[ \t]*+\z"), "blank")
        .when(F.size("_fields") < FIELDS_PER_RECORD, "too_few_fields")
        .when(F.size("_fields") > FIELDS_PER_RECORD, "too_many_fields")
        .when(F.isnull("created_at_dt"), "bad_time")
        .when(F.col("sensor_id") == "", "bad_sensor")
        .when(F.isnull("temperature"), "bad_temperature")
        .when(F.isnull("vibration"), "bad_vibration")
    )
    output_cols = {name: F.col(name) for name in RECORD.names} | {"reason": reason}
    return _with_columns_evaluated_once(_parse_fields(lines, 0), output_cols).select(
        *lines.columns, *output_cols
    )


def sound_records(lines: DataFrame) -> DataFrame:
    """Return parsed records for the lines that pass `validate_log`."""
    return validate_log(lines).filter("reason IS NULL").drop("reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that fail `validate_log` with their `reason`; most valid lines skip parsing."""
    candidates_df = lines.filter(~F.col("value").rlike(_VALID_LINE_FAST_PATTERN))
    return (
        validate_log(candidates_df)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def split_at_record_starts(line: Column | str) -> Column:
    """Split a line before each record start. Concatenating the fragments restores the line."""
    return F.split(line, _RECORD_BOUNDARY_PATTERN)


def split_concatenated_records(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per record, with `record_no` from 1 to `records_in_line`."""
    passthrough_cols = [name for name in lines.columns if name != "value"]
    split_df = _with_columns_evaluated_once(
        lines, {"_pieces": split_at_record_starts("value")}
    ).select(*passthrough_cols, "_pieces", F.size("_pieces").alias("records_in_line"))
    exploded_df = split_df.select("*", F.posexplode("_pieces").alias("_index", "value"))
    record_no = (F.col("_index") + 1).alias("record_no")
    return exploded_df.select(*passthrough_cols, record_no, "records_in_line", "value")


def recover_records(lines: DataFrame) -> DataFrame:
    """Recover valid records from rejected lines that contain concatenated records or noise.

    A fragment must end with a closing parenthesis. Otherwise, a record truncated within its last
    number would pass validation with an incorrect reading.
    """
    fragments_df = split_concatenated_records(rejected_lines(lines).drop("reason"))
    return sound_records(fragments_df.filter(F.rtrim("value").endswith(")")))
