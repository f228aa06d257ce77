"""Parse log line fields into typed values. Malformed input yields null instead of raising.

[2020-09-4 7:5:31]<TAB>ERROR<TAB>sensor[412]:<TAB>(temperature<TAB>148.20, vibration<TAB>-39.06)
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultmart.schemas import TIMESTAMP, READING

# Sentinel value that a sensor logs for a failed reading.
ERR = "err"

# Only the year is guaranteed to be zero-padded, and the time of day is optional.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d?:\d\d?:\d\d?)?\z"
_MANTISSA_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}[eE][+-]?\d++\z"


def _remove_substrings(text: Column, *substrings: str) -> Column:
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def extract_time_text(field: Column) -> Column:
    """Extract the timestamp string, e.g. `2020-09-04` from `[2020/09/04]`."""
    return F.replace(_remove_substrings(field, "[", "]"), F.lit("/"), F.lit("-"))


def extract_sensor_digits(field: Column) -> Column:
    """Extract the digits, e.g. `0412` from `sensor[0412]:`, or an empty string if it has none."""
    return F.regexp_replace(field, r"\D+", "")


def extract_temperature_text(field: Column) -> Column:
    """Extract the temperature string, e.g. `148.20` from `148.20, vibration`."""
    return F.trim(_remove_substrings(field, "vibration", ","))


def extract_vibration_text(field: Column) -> Column:
    """Extract the vibration string, e.g. `-39.06` from `-39.06)`."""
    return F.trim(_remove_substrings(field, ")"))


def to_time(text: Column) -> Column:
    """Parse a valid date with an optional time; a cast alone would accept many more formats."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast(TIMESTAMP))


def to_reading(text: Column, err_value: int | None) -> Column:
    """Parse a reading rounded to two decimal places, or return `err_value` for `err`."""
    # Check the magnitude as a double first, since a decimal cast would fully expand 1e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    reading = text.try_cast(READING)
    scientific = F.when(magnitude < 1e-3, F.lit(0).cast(READING)).when(
        magnitude < 1e17, reading
    )
    return (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), reading)
        .when(text == ERR, F.lit(err_value).cast(READING))
        .when(text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific)
    )
