"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faultmart.llm import jobs
from faultmart.llm.fingerprints import as_hex
from faultmart.llm.near_duplicates import deduplicate_by_group, near_duplicate_groups
from tests.comparison import assert_rows
from tests.llm.documents import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    split_into_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_into_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def precedence_key(doc_id: int | None, text: str | None) -> tuple:
    signed_hash = (xxh64_intdigest((text or "").encode(), 42) ^ 2**63) - 2**63
    return doc_id is None, doc_id, signed_hash


def groups_by_brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (precedence_key(doc_id, text), reference_simhash(text)) for doc_id, text in rows
    ]
    groups: list[list[tuple]] = []
    for rank, simhash in fingerprints:
        connected = [
            g
            for g in groups
            if any((simhash ^ other).bit_count() <= 2 for _, other in g)
        ]
        groups = [g for g in groups if g not in connected] + [
            sum(connected, [(rank, simhash)])
        ]
    return [
        (rank[1], f"{simhash:016x}", min(group)[0][1], rank == min(group)[0])
        for group in groups
        for rank, simhash in group
    ]


def make_near_duplicate_chain(count: int) -> list[str]:
    """Generate texts by successive one-word edits, so distant texts match only transitively."""
    rng = Random(1)
    words = generate_prose(rng, 3000).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


def test_grouping_is_transitive_across_oversized_buckets(spark_at_scale):
    rows = edge_case_rows() + [
        (1000 - n, text) for n, text in enumerate(make_near_duplicate_chain(120))
    ]
    expected = groups_by_brute_force(rows)
    simhash_by_id = {doc_id: int(simhash, 16) for doc_id, simhash, *_ in expected}
    assert any(
        (int(simhash, 16) ^ simhash_by_id[group]).bit_count() > 2
        for _, simhash, group, _ in expected
    )
    groups_df = near_duplicate_groups(
        documents(spark_at_scale, rows), page_size=2
    ).drop("text_hash")
    assert_rows(
        groups_df.withColumn("fingerprint", as_hex(F.col("fingerprint"))), expected
    )


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    expected = groups_by_brute_force(
        read_stored_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert_rows(jobs.duplicate_groups(spark, medium_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text, unique_text = (generate_prose(Random(seed), 60) for seed in (1, 2))
    expected = [
        (1, duplicate_text),
        (4, unique_text),
        (5, None),
        (None, "without an id"),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (1, duplicate_text),
            (2, f" {duplicate_text}\n"),
            (2, duplicate_text),
            (6, ""),
        ],
    )
    result = deduplicate_by_group(docs, near_duplicate_groups(docs))
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), expected)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_removes_duplicates_with_null_or_non_unique_ids(request, session):
    text_a, text_b, text_c, text_d, text_e = (
        generate_prose(Random(seed), 60) for seed in range(5)
    )
    expected = [(1, text_a), (2, text_b), (2, text_c), (None, text_d), (None, text_e)]
    duplicates = [(2, text_a), (None, text_a), (None, text_d), (3, text_c), (3, text_b)]
    docs = documents(request.getfixturevalue(session), expected + duplicates)
    result = deduplicate_by_group(docs, near_duplicate_groups(docs))
    assert_rows(result.select("doc_id", "text"), expected)


def test_empty_corpus_has_no_groups(spark):
    docs = documents(spark, [])
    assert deduplicate_by_group(docs, near_duplicate_groups(docs)).isEmpty()
