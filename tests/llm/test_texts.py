"""Tests for the vectorized text helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultmart.llm import texts
from tests.comparison import assert_rows
from tests.llm.documents import split_into_words

TEXTS = st.lists(st.text("ab é\n\t\r\x0b\x0c\x1c ", max_size=12), max_size=6)


@given(TEXTS)
def test_split_words_and_lines_match_per_text_splitting(values):
    array = pa.array(["sliced off", *values], pa.string())[1:]
    words = texts.split_words(array)
    actual = list(zip(words.owner, words.values.to_pylist(), strict=True))
    assert actual == [
        (n, word) for n, text in enumerate(values) for word in split_into_words(text)
    ]

    lines, line_numbers = texts.split_lines(array)
    assert list(
        zip(lines.owner, line_numbers, lines.values.to_pylist(), strict=True)
    ) == [
        (n, line_number, line)
        for n, text in enumerate(values)
        for line_number, line in enumerate(text.split("\n"))
        if split_into_words(line)
    ]


@given(TEXTS, st.integers(1, 20))
def test_slices_respect_byte_limit_without_splitting_texts(values, max_bytes):
    batches = [
        values[row_slice]
        for row_slice in texts.iter_slices(pa.array(values, pa.string()), max_bytes)
    ]
    assert [text for batch in batches for text in batch] == values
    assert all(
        len(batch) == 1 or len("".join(batch).encode()) <= max_bytes
        for batch in batches
    )


@given(st.lists(st.integers(0, 5)))
def test_flags_duplicates_and_counts_occurrences(values):
    array = np.array(values, np.int64)
    assert list(texts.is_duplicate(array)) == [
        v in values[:n] for n, v in enumerate(values)
    ]
    assert list(texts.count_occurrences(array)) == [
        values.count(value) for value in values
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xff b").cast("string").alias("text"))
    length_udf = texts.batched_udf(
        lambda values: pa.array(map(len, values.to_pylist())), "long"
    )
    assert_rows(invalid_df.select(length_udf(texts.sanitize_text())), [(4,)])
