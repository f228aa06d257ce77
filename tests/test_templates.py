"""Tests for extracting templates from rejected log lines. The malformed lines are synthetic."""

from faultmart.definitions import sql_definitions
from faultmart.plans.quality import unreadable_line_templates
from tests.builders import day, line, write_inputs
from tests.comparison import assert_rows, collect_rows, fetch_sql_rows


def test_lines_that_differ_only_in_their_values_share_a_template(spark, tmp_path):
    log_lines = [
        line(),
        *(f"collector {n} restarted at 2020-9-{n} 1:2:{n}" for n in (10, 2, 30)),
        *(f"dump {'0f3a' * n}" for n in (8, 9, 5000)),
        *(line(sensor=str(n)) * n for n in (2, 3, 200)),
        *(line()[:length] for length in (7, 15, 24, 45)),
        *(f"door opened by {name}" for name in ("Ann", "Bo Li", "Çelik", "D. van Dam")),
        *(line(sensor=digits) for digits in ("１２", "３４", "٣")),
    ]
    input_dir = write_inputs(
        tmp_path, failure_log=[(text, day("2020-10-01")) for text in log_lines]
    )
    restart_line = "collector 2 restarted at 2020-9-2 1:2:2"
    assert_rows(
        unreadable_line_templates(spark, input_dir).select(
            "template", "lines", "example"
        ),
        [
            ("collector <NUM> restarted at <DATE>", 3, restart_line),
            ("dump <HEX>", 3, f"dump {'0f3a' * 8}"),
            ("<RECORD> ...", 3, line(sensor="2") * 2),
            ("<CUT_RECORD>", 4, line()[:7]),
            ("door opened by <*>", 4, "door opened by Ann"),
            (
                line("<DATE>", "<NON_ASCII_NUM>", "<LEVEL>", "<NUM>", "<NUM>"),
                3,
                line(sensor="٣"),
            ),
        ],
    )


def test_small_template_set_covers_all_rejected_lines(spark, large_dir):
    rejected_rows = [
        row[1:]
        for row in fetch_sql_rows(sql_definitions()["log_quarantine"], large_dir)
    ]
    templates_df = unreadable_line_templates(spark, large_dir)
    template_rows = collect_rows(templates_df.select("lines", "example", "reason"))
    assert sum(row[0] for row in template_rows) == len(rejected_rows)
    assert {row[1:] for row in template_rows} <= set(rejected_rows)
    assert len(template_rows) < len(rejected_rows) / 10
