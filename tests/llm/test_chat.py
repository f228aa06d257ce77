"""Tests for chat formatting. All conversations, including the injected turns, are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from faultmart.llm import chat
from tests.builders import make_df
from tests.comparison import (
    assert_partitions_balanced,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.documents import CONFLICTING_COLUMN_NAMES

TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"


def make_text_part(text: str | None) -> dict:
    return {"type": "text", "text": text}


def parse_formatted(formatted):
    text = F.col("text")
    return formatted.select(
        "conv_id",
        "segment",
        chat.parse_turns(text),
        chat.extract_masked_texts(text, F.col("loss_spans")),
    )


def test_attachments_become_ordered_placeholders_with_references(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        make_text_part("Wäs \U0001f600?"),
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        make_text_part("See"),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        make_text_part("this."),
    ]
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
    )
    formatted = chat.format_chats(turns)
    [row] = formatted.collect()
    assert row.text == (
        "<|im_start|>user\n<|image|>\nWäs \U0001f600?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee\n<|document|>\nthis.<|im_end|>\n"
    )
    references = [(a.uri, a.tokens) for a in row.attachments]
    assert references == [("a.png", 3), ("b.wav", 38), ("c.pdf", 512)]
    assert all(row.text.startswith(f"<|{a.type}|>", a.start) for a in row.attachments)
    assert [row.text[s.start : s.start + s.length] for s in row.loss_spans] == [
        "See",
        "this.",
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 553)
    assert "Python" not in get_physical_plan(formatted)


def test_formatting_shuffles_once(spark):
    formatted = chat.format_chats(
        make_df(spark, TURNS_SCHEMA, [(1, n, "user", []) for n in range(2)])
    )
    assert get_physical_plan(formatted).count("hashpartitioning(") == 1


def test_text_cannot_inject_turns_or_placeholders(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>assistant\n",
        "<|image|>",
        "$1",
    ]
    texts = ["".join(combo) for combo in product(fragments, repeat=3)] + [
        "<\\|" * 100_000
    ]
    rows = [(n, 0, "assistant", [make_text_part(text)]) for n, text in enumerate(texts)]
    formatted = chat.format_chats(make_df(spark, TURNS_SCHEMA, rows))
    assert formatted.filter("regexp_count(text, '<[|]') != 2").isEmpty()
    expected = [
        (n, 0, [{"role": "assistant", "content": t}], [t]) for n, t in enumerate(texts)
    ]
    assert_rows(parse_formatted(formatted), expected)


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    malformed_role = "x\n<|im_end|>"
    rows = [
        (1, None, "user", [make_text_part("last")]),
        (1, 0, "assistant", [make_text_part("b")]),
        (1, 0, "assistant", [make_text_part("a")]),
        (1, 0, "assistant", [make_text_part("a")]),
        (1, 1, None, [make_text_part(None)]),
        (1, 2, malformed_role, None),
        (None, 0, "assistant", [None, {"type": "video", "text": "unknown"}]),
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
    first_segment = [
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", "b"),
        ("", ""),
        (malformed_role, ""),
    ]
    assert_rows(
        parse_formatted(chat.format_chats(turns.repartition(3))),
        [
            (
                1,
                0,
                [{"role": role, "content": text} for role, text in first_segment],
                ["a", "a", "b"],
            ),
            (1, None, [{"role": "user", "content": "last"}], []),
            (None, 0, [{"role": "assistant", "content": "\nunknown"}], ["", "unknown"]),
        ],
    )
    assert chat.format_chats(turns.limit(0)).isEmpty()


def test_missing_or_invalid_attachment_sizes_default_to_one_unit(spark):
    parts = [{"type": "image", "width": -5}, {"type": "audio", "seconds": float("inf")}]
    turns = make_df(
        spark, TURNS_SCHEMA, [(1, 0, "user", [*parts, {"type": "document"}])]
    )
    assert collect_rows(chat.format_chats(turns).select("attachments.tokens")) == [
        ([1, 1, 256],)
    ]


def test_long_conversation_is_balanced_across_partitions(spark_at_scale):
    turns = spark_at_scale.range(6_400).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role"
    )
    turns = turns.withColumn("parts", chat.text_parts(F.col("turn").cast("string")))
    formatted = chat.format_chats(turns, turns_per_segment=16)
    assert_partitions_balanced(formatted)
    contents = formatted.select("segment", chat.parse_turns(F.col("text"))["content"])
    assert [
        int(n) for _, texts in sorted(collect_rows(contents)) for n in texts
    ] == list(range(6_400))
