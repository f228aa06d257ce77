"""Tests for SimHash fingerprints and Hamming radius search against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faultmart.llm import fingerprints
from faultmart.llm.blocking import block_masks, candidate_tiles
from tests.builders import make_df
from tests.comparison import (
    assert_partitions_balanced,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.documents import (
    documents,
    edge_case_rows,
    generate_prose,
    split_into_words,
)


def reference_simhash(text: str | None) -> str:
    words = [word.encode() for word in split_into_words((text or "").lower())]
    bit_weights = np.zeros(64, int)
    for start in range(len(words)):
        term, term_hash = words[start : start + 2], 42
        for word in term:
            term_hash = xxh64_intdigest(word, term_hash)
        signs = np.array([1 if term_hash >> bit & 1 else -1 for bit in range(64)])
        bit_weights += signs * min(sum(map(len, term)), 32)
    return f"{sum(1 << bit for bit in range(64) if bit_weights[bit] > 0):016x}"


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_matches_reference(spark):
    fingerprints_df = fingerprints.simhash(documents(spark, edge_case_rows()))
    assert "Python" not in get_physical_plan(fingerprints_df)
    assert_rows(
        fingerprints_df.select("doc_id", fingerprints.as_hex(F.col("fingerprint"))),
        [(doc_id, reference_simhash(text)) for doc_id, text in set(edge_case_rows())],
    )


def test_hamming_distance_increases_as_more_text_is_replaced(spark):
    original, replacement = (generate_prose(Random(seed), 2000) for seed in (1, 2))
    rows = [
        (offset, original[:offset] + replacement[offset:])
        for offset in (len(original), 11_000, 6_000, 0)
    ]
    docs = documents(spark, [(-1, original), *rows[1:]])
    simhash_by_id = dict(
        collect_rows(fingerprints.simhash(docs).select("doc_id", "fingerprint"))
    )
    distances = [
        hamming_distance(simhash_by_id[-1], simhash_by_id[offset])
        for offset, _ in rows[1:]
    ]
    assert distances == sorted(set(distances))


@pytest.mark.parametrize(
    ("radius", "blocks", "page_size"), [(3, 5, 8), (5, 6, 512), (0, 1, 512)]
)
def test_blocking_finds_all_pairs_within_radius(spark, radius, blocks, page_size):
    rng = Random(1)
    values = [
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5))))
        - 2**63
        for centre in (0, 2**63, rng.getrandbits(64))
        for _ in range(60)
    ]
    rows = list(enumerate(values))
    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", [*rows, (None, None)]
    )
    pairs = (
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(values)), 2)
    )
    similar_pairs_df = fingerprints.find_similar_pairs(
        fingerprints_df, radius, blocks, page_size
    )
    assert "Python" not in get_physical_plan(similar_pairs_df)
    assert_rows(similar_pairs_df, [pair for pair in pairs if pair[2] <= radius])
    expected_counts = [
        (doc_id, a, sum(hamming_distance(a, b) <= radius for b in values) - 1)
        for doc_id, a in rows
    ]
    counts_df = fingerprints.count_neighbours(
        fingerprints_df, radius, blocks, page_size
    )
    assert_rows(counts_df, [*expected_counts, (None, None, 0)])


def test_count_neighbours_preserves_key_columns(spark):
    rows = [(1, 10, 0, "old"), (1, 11, 1, "old"), (None, 12, -1, "old")]
    fingerprints_df = make_df(
        spark, "doc_id long, text_hash long, fingerprint long, n_near string", rows
    )
    expected = [(1, 10, 0, 1), (1, 11, 1, 1), (None, 12, -1, 0)]
    assert_rows(fingerprints.count_neighbours(fingerprints_df), expected)


def test_skewed_bucket_is_balanced_across_partitions(spark_at_scale):
    skewed_df = spark_at_scale.range(2000).toDF("fingerprint")
    tiles = candidate_tiles(skewed_df, block_masks(1, 2)[1:], page_size=50)
    assert_partitions_balanced(tiles)
    assert collect_rows(tiles.selectExpr("sum(size(left) * size(right))")) == [
        (2000**2,)
    ]


def test_empty_corpus_has_no_neighbours(spark):
    assert fingerprints.count_neighbours(
        fingerprints.simhash(documents(spark, []))
    ).isEmpty()


def test_block_count_must_exceed_radius():
    with pytest.raises(ValueError, match="more blocks"):
        block_masks(3, 3)
