"""Tests for packing against `tokenizers`, a naive knapsack and the sequence count lower bound."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultmart.llm import jobs
from faultmart.llm.configuration_lp import (
    solve_unbounded_knapsack,
    plan_bins,
    solve_fractional,
)
from faultmart.llm.corpus import tokenizer_file
from faultmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from faultmart.llm.word_tokenizer import WordTokenizer
from tests.comparison import assert_partitions_balanced, assert_rows, collect_rows
from tests.llm.documents import documents, edge_case_rows, read_stored_rows


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


def reference_chunks(
    reference_tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk),
                    zlib.crc32(chunk.tobytes()),
                )
            )
    return chunks


def count_sequences(packed_df, capacity: int) -> int:
    """Count the sequences, asserting that they have no gaps and fit within the capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from("aAsS'.,-1 \ń")))
)
def test_word_tokenizer_matches_full_text_tokenization(tokenizer, library, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        list(token_ids) for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_rejects_vocabulary_with_spaces_in_tokens():
    with pytest.raises(ValueError, match="words apart"):
        WordTokenizer(tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("share", [0, 0.01, 0.1, 1])
def test_knapsack_matches_naive_recurrence(share):
    rng = np.random.default_rng(1)
    values = np.arange(301) * rng.uniform(0.5, 1, 301) * (rng.random(301) < share)
    expected = [0.0]
    for capacity in range(1, 301):
        expected.append(
            max(values[n] + expected[capacity - n] for n in range(1, capacity + 1))
        )
    best, chosen = solve_unbounded_knapsack(values)
    assert np.allclose(best, expected)
    assert np.allclose(
        best, values[chosen] + best[np.arange(301) - chosen] * (chosen > 0)
    )


def test_linear_program_outperforms_best_fit_decreasing():
    # Best-fit decreasing uses eleven bins for every nine in the optimal packing.
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert plan_bins(histogram, 100).total() == 9_000


@pytest.mark.parametrize("scale", [1, 10**9])
@pytest.mark.parametrize("seed", range(4))
def test_bin_plan_meets_demand_exactly_and_is_near_optimal(seed, scale):
    rng = Random(seed)
    lengths = Counter(
        min(256, int(rng.lognormvariate(3.5, 1)) + 1) for _ in range(2000)
    )
    histogram = {length: count * scale for length, count in lengths.items()}
    bins = plan_bins(histogram, 256)
    packed_counts = Counter()
    for configuration, count in bins.items():
        assert sum(length * copies for length, copies in configuration) <= 256
        packed_counts.update(
            {length: copies * count for length, copies in configuration}
        )
    assert packed_counts == Counter(histogram)
    assert bins.total() <= 1.002 * math.ceil(
        sum(n * count for n, count in histogram.items()) / 256
    )


def test_fractional_solution_packs_short_items_with_long_items():
    # Short items fill bins exactly on their own, which would leave one long item per remaining bin.
    demand = np.bincount([10, 25, 69, 73], [3000, 1000, 1000, 1000], 101).astype(int)
    assert solve_fractional(demand).total() <= 1.02 * 2000


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_sequences_contain_each_chunk_exactly_once(spark, tokenizer, library, rows):
    boundary_rows = [(50 + n, "a " * n) for n in (62, 63, 64, 127)] if rows else []
    chunks_df = tokenize_and_split(
        documents(spark, rows + boundary_rows), tokenizer, capacity=64, end_id=1
    )
    conflicting_columns = dict.fromkeys(["offset", "rank", "row"], F.lit("extra"))
    packed_df = pack_pieces(chunks_df.withColumns(conflicting_columns), 64)
    actual_df = packed_df.select("doc_id", "piece", "start", "length", F.crc32("ids"))
    assert_rows(actual_df, reference_chunks(library, rows + boundary_rows, 64))
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_sequences(packed_df, 64)
    for sequence_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


def test_skewed_lengths_are_ranked_across_balanced_partitions(spark_at_scale):
    chunks_df = spark_at_scale.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 4L, 3L) AS length"
    )
    packed_df = pack_pieces(chunks_df, 10)
    assert_partitions_balanced(packed_df)
    assert count_sequences(packed_df, 10) == 3000


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, small_dir, library
):
    expected = reference_chunks(
        library, read_stored_rows(small_dir, "documents", "doc_id", "text"), 4096
    )
    packed_df = jobs.packed_pieces(spark, small_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_sequences(packed_df, 4096) == math.ceil(
        sum(row[3] for row in expected) / 4096
    )
