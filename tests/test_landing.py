"""Tests for reading raw landing files. All files, including malformed ones, are synthetic."""

import json

import pytest

from faultmart.sources import landing
from tests.builders import at
from tests.comparison import assert_rows

EXPORTED_AT = at("2020-08-01 06:00")


def write_landing_files(tmp_path, *contents: str) -> str:
    for index, content in enumerate(contents):
        (tmp_path / f"part-{index}").write_bytes(content.encode())
    return str(tmp_path)


def test_json_reads_ids_as_strings_and_preserves_values(spark, tmp_path):
    content = r"""[
        {"equipment_id": 123456789012345678, "name": " Pü \"1\"\r\n", "group_name": "",
         "updated_at_dt": "2018-11-04 00:30:00.000001"},
        {"equipment_id": "007", "name": null, "unknown": 1}
    ]"""
    folder = write_landing_files(
        tmp_path, content, '[{"equipment_id": null, "name": "x"}]', "[]"
    )
    assert_rows(
        landing.read_equipment(spark, folder, EXPORTED_AT),
        [
            ("123456789012345678", ' Pü "1"\r\n', "", at("2018-11-04 00:30:00.000001")),
            ("007", None, None, EXPORTED_AT),
            (None, "x", None, EXPORTED_AT),
        ],
    )


def make_equipment_json(count: int) -> str:
    return json.dumps([{"equipment_id": i} for i in range(count)], indent=2)


def test_json_with_numeric_ids_is_read_only_once(spark, tmp_path):
    def get_bytes_read() -> int:
        filesystem = spark._jvm.org.apache.hadoop.fs.FileSystem
        return filesystem.getGlobalStorageStatistics().get("file").getLong("bytesRead")

    content = make_equipment_json(2000)
    df = landing.read_equipment(
        spark, write_landing_files(tmp_path, content), EXPORTED_AT
    )
    bytes_before = get_bytes_read()
    assert_rows(df.select("equipment_id"), [(str(i),) for i in range(2000)])
    assert len(content) <= get_bytes_read() - bytes_before < 2 * len(content)


def test_json_file_larger_than_input_split_yields_each_object_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    df = landing.read_equipment(
        session, write_landing_files(tmp_path, make_equipment_json(2000)), EXPORTED_AT
    )
    assert_rows(df.select("equipment_id"), [(str(i),) for i in range(2000)])


def test_json_with_byte_order_mark_preserves_numeric_literals(spark, tmp_path):
    ids = ["17", "1.50", "1e3", "9" * 40]
    objects = ",\r\n".join(f'{{"equipment_id": {text}}}' for text in ids)
    folder = write_landing_files(tmp_path, f"\ufeff[\r\n{objects}\r\n]\r\n", "", "\n")
    df = landing.read_equipment(spark, folder, EXPORTED_AT)
    assert_rows(df.select("equipment_id"), [(text,) for text in ids])


def test_truncated_json_raises_read_error(spark, tmp_path):
    folder = write_landing_files(tmp_path, '[{"equipment_id": 1}, {"equipment')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.read_equipment(spark, folder, EXPORTED_AT).collect()


def test_csv_reads_ids_as_strings_and_skips_headers(spark, tmp_path):
    header = "equipment_id,sensor_id"
    folder = write_landing_files(
        tmp_path, f'{header}\n01, 7 \n"a,""b""\nc",\n,\n', f"{header}\r\n#1,2\r\n"
    )
    assert_rows(
        landing.read_sensor_pairs(spark, folder),
        [("01", " 7 "), ('a,"b"\nc', None), (None, None), ("#1", "2")],
    )


def test_csv_preserves_quoted_newlines_with_crlf_or_lf_line_endings(spark, tmp_path):
    header = "equipment_id,sensor_id"
    contents = (
        eol.join([header, '"a\r\nb","c\nd"', "1,2", ""]) for eol in ("\r\n", "\n")
    )
    df = landing.read_sensor_pairs(spark, write_landing_files(tmp_path, *contents))
    assert_rows(df, [("a\r\nb", "c\nd"), ("1", "2")] * 2)


def test_csv_with_swapped_columns_raises_read_error(spark, tmp_path):
    folder = write_landing_files(tmp_path, "sensor_id,equipment_id\n7,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing.read_sensor_pairs(spark, folder).collect()


def test_log_lines_are_split_on_cr_lf_and_crlf(spark, tmp_path):
    long_line = "é" * 300_000
    folder = write_landing_files(tmp_path, f" a\tb \r\n\r\nc\rd\n{long_line}\r\n")
    expected = [(text,) for text in (" a\tb ", "", "c", "d", long_line)]
    assert_rows(landing.read_log_lines(spark, folder), expected)
