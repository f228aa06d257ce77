"""Tests for parsing raw log lines. All lines, including corrupted ones, are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from faultmart.operators.log_parser import (
    parse_log,
    rejected_lines,
    sound_records,
    split_concatenated_records,
    validate_log,
)
from faultmart.schemas import LOG_LINE
from tests.builders import at, make_df, line, reading
from tests.comparison import assert_rows, get_physical_plan


def lines(spark, texts):
    return make_df(spark, LOG_LINE, [(text,) for text in texts])


def assert_column(spark, column: str, expected: dict, parse=parse_log) -> None:
    assert_rows(
        parse(lines(spark, expected)).select("value", column), list(expected.items())
    )


def test_parses_valid_line(spark):
    text = "[2020-09-4 7:5:31]\tERROR\tsensor[412]:\t(temperature\t148.20, vibration\t-3975.06)"
    expected = (
        text,
        at("2020-09-04 07:05:31"),
        "ERROR",
        "412",
        reading(148.2),
        reading(-3975.06),
    )
    assert_rows(parse_log(lines(spark, [text])), [expected])


def test_parses_timestamps(spark):
    valid = {
        "2020-09-04 07:05:31": "2020-09-04 07:05:31",
        "2020-9-4 0:0:0": "2020-09-04",
        "2020/09/04": "2020-09-04",
        "2020/2-29 23:59:59": "2020-02-29 23:59:59",
        "2018-11-4 0:30:0": "2018-11-04 00:30",
        "0001-1-1": "0001-01-01",
        "1582-10-10": "1582-10-10",
        "9999-12-31 23:59:59": "9999-12-31 23:59:59",
    }
    invalid = [
        *(
            "",
            "2021-02-29",
            "2020-13-1",
            "2020-0-1",
            "0000-1-1",
            "20-1-1",
            "04/09/2020",
            "2020-1",
        ),
        *(
            "2020-1-1 24:0:0",
            "2020-1-1 1:60:0",
            "2020-1-1 1:1:60",
            "2020-1-1 1:1",
            "２０２０-1-1",
        ),
        *(
            "2020-1-1T1:1:1",
            "2020-1-1  1:1:1",
            "2020-1-1 1:1:1.5",
            "2020-1-1 1:1:1Z",
            "2020-1-1\n",
        ),
        *(" 2020-1-1", "2020-1-1 ", "2020-001-1"),
    ]
    expected = {line(raw): at(normalized) for raw, normalized in valid.items()}
    assert_column(
        spark, "created_at_dt", expected | {line(raw): None for raw in invalid}
    )


def test_sensor_ids_keep_only_ascii_digits(spark):
    ids = {"0017": "0017", "a1-2": "12", "n/a": "", "١٢": "", "9" * 30: "9" * 30}
    assert_column(
        spark, "sensor_id", {line(sensor=text): digits for text, digits in ids.items()}
    )


@pytest.mark.parametrize("measure", ["temperature", "vibration"])
def test_parses_readings(spark, measure):
    valid = {
        "err": 0,
        " err ": 0,
        "5.": 5,
        "+.5": 0.5,
        "1.005": 1.01,
        "-1.005": -1.01,
        "1.00499999999999999999999999999999999999999999": 1,
        "2.5e2": 250,
        "5E-3": 0.01,
        "1e-999999999": 0,
        "0e999999999": 0,
        "0" * 50 + "7": 7,
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        "",
        "ERR",
        "NaN",
        "Infinity",
        ".",
        "1 2",
        "1e",
        "0x1",
        "1d",
        "٣",
        "1\n",
        "1e999",
    ]
    overflowing = ["9999999999999999.995", "1e16", "9" * 19]
    cases = valid | dict.fromkeys(invalid + overflowing)
    expected = {
        line(**{measure: text}): reading(value) for text, value in cases.items()
    }
    assert_column(spark, measure, expected)


def test_null_err_policy_treats_err_as_missing(spark):
    parsed = parse_log(
        lines(spark, [line(temperature="err", vibration="0")]), err_policy="null"
    )
    assert_rows(parsed.select("temperature", "vibration"), [(None, reading(0))])
    with pytest.raises(ValueError, match="err_policy"):
        parse_log(parsed, err_policy="skip")


def test_validation_reports_first_matching_rejection_reason(spark):
    reasons = {
        "": "blank",
        " \t\t\t\t\t ": "blank",
        "collector restarted": "too_few_fields",
        line() * 2: "too_many_fields",
        line() + "\t": "too_many_fields",
        line("2020-02-30", sensor="x"): "bad_time",
        line(sensor="x", temperature="x"): "bad_sensor",
        line(temperature="x", vibration="x"): "bad_temperature",
        line(vibration="NaN"): "bad_vibration",
        line("2015/01/01", level="fatal", temperature="err"): None,
    }
    assert_column(spark, "reason", reasons, validate_log)


def test_splits_concatenated_records(spark):
    first = line(sensor="1")
    second = line("2020/09/05", sensor="2")
    concatenated = lines(spark, ["noise" + first + second, first, ""])
    expected = [
        (1, 3, "noise"),
        (2, 3, first),
        (3, 3, second),
        (1, 1, first),
        (1, 1, ""),
    ]
    assert_rows(split_concatenated_records(concatenated), expected)


def test_unsplit_concatenated_line_yields_first_record_with_null_vibration(spark):
    parsed = parse_log(lines(spark, [line(sensor="1") + line(sensor="2")]))
    assert_rows(
        parsed.select("sensor_id", "temperature", "vibration"),
        [("1", reading(1.5), None)],
    )


def test_splits_long_line_without_truncation(spark):
    sensors = [str(i) for i in range(3000)]
    concatenated = lines(spark, ["".join(line(sensor=sensor) for sensor in sensors)])
    records = parse_log(split_concatenated_records(concatenated)).select(
        "record_no", "sensor_id"
    )
    assert_rows(records, list(enumerate(sensors, start=1)))


def test_parsing_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        validate_log(split_concatenated_records(lines(spark, [line()])))
    )


def plain_time(field: str) -> datetime | None:
    text = field.replace("[", "").replace("]", "").replace("/", "-")
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)(?: (\d\d?):(\d\d?):(\d\d?))?", text, re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups("0")))
    except ValueError:
        return None


def reference_parse_reading(text: str) -> Decimal | None:
    text = text.strip(" ")
    if text == "err":
        return reading(0)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        if abs(float(text)) < 1e16:
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    return None


def reference_parse_record(text: str) -> tuple:
    parsers = {
        0: plain_time,
        1: str,
        2: lambda field: "".join(re.findall("[0-9]", field)),
        4: lambda field: reference_parse_reading(
            field.replace("vibration", "").replace(",", "")
        ),
        5: lambda field: reference_parse_reading(field.replace(")", "")),
    }
    fields = text.split("\t")
    return tuple(
        parse(fields[i]) if i < len(fields) else None for i, parse in parsers.items()
    )


@pytest.fixture(scope="module")
def damaged_texts() -> list[str]:
    rng = Random(1)

    def make_corrupted_line() -> str:
        time = rng.choice(["2020-09-4 7:5:31", "2021-02-28 23:59:59", "2020/11/20"])
        temperature, vibration = rng.choices(
            ["err", "148.205", "148.20", "-39.06"], k=2
        )
        chars = list(line(time, temperature=temperature, vibration=vibration))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choices(
                "0159-+/:.,eE )[]\t\né"
            )
        return "".join(chars)

    return [make_corrupted_line() for _ in range(50_000)]


def test_fuzzed_lines_match_python_reference_parser(spark, damaged_texts):
    expected = [(text, *reference_parse_record(text)) for text in damaged_texts]
    assert_rows(parse_log(lines(spark, damaged_texts)), expected)


def test_every_line_is_either_valid_or_rejected(spark, damaged_texts):
    df = lines(spark, damaged_texts)
    valid, rejected = (
        filter_fn(df).select("value") for filter_fn in (sound_records, rejected_lines)
    )
    assert_rows(valid.union(rejected), [(text,) for text in damaged_texts])
