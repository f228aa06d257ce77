"""Tests for text statistics against brute force, and for likelihood ratios on labelled documents."""

import math
import re
import string
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from faultmart.llm import jobs
from faultmart.llm.corpus import Corpus
from faultmart.llm.quality_rules import STATISTICS, fit_log_ratios, evaluate_quality
from tests.comparison import assert_rows, get_physical_plan, collect_rows
from tests.llm.documents import (
    documents,
    edge_case_rows,
    generate_prose,
    split_into_words,
)


def reference_statistics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = Random(1)
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    random_texts = ["".join(rng.choices("ab  \n#", k=n % 40)) for n in range(300)]
    rows = edge_case_rows() + list(
        enumerate([*map(" ".join, boundary_cases), *random_texts], 100)
    )
    evaluated_df = evaluate_quality(documents(spark, rows), np.zeros(7))
    assert_rows(
        evaluated_df.select("doc_id", *STATISTICS, "base_failed", "kept", "path"),
        [
            (
                doc_id,
                *reference_statistics(text),
                not reference_statistics(text)[-1],
                "extra",
            )
            for doc_id, text in rows
        ],
    )


def test_log_ratio_matches_mean_under_smoothed_multinomials(spark):
    def extract_ngrams(text: str) -> list:
        punctuation = re.escape(string.punctuation)
        tokens = re.findall(rf"[{punctuation}]+|[^{punctuation}\s]+", text)
        return tokens + list(pairwise(tokens))

    texts = ["a b, c. a b", "b c a", "a!! b!! c!!", "a b, c. a b", ""]
    target, raw = (
        Counter(g for text in subset for g in extract_ngrams(text))
        for subset in (texts[:2], texts)
    )
    num_buckets = 1_000_003
    scale = raw.total() / target.total()

    def log_ratio(ngram) -> float:
        target_prob = (target[ngram] + 2) / (target.total() + 2 * num_buckets)
        return math.log(
            target_prob
            * (raw.total() + 2 * scale * num_buckets)
            / (raw[ngram] + 2 * scale)
        )

    docs = documents(spark, list(enumerate(texts)))
    evaluated_df = evaluate_quality(
        docs, fit_log_ratios(docs.filter("doc_id < 2"), docs, num_buckets)
    )
    means = (
        sum(map(log_ratio, extract_ngrams(text))) / max(len(extract_ngrams(text)), 1)
        for text in texts
    )
    assert_rows(evaluated_df.select("doc_id", "log_ratio"), list(enumerate(means)))


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_prose(Random(1), 90))]], ids=["empty", "none trusted"]
)
def test_only_base_rules_apply_without_trusted_documents(spark, rows):
    docs = documents(spark, rows)
    evaluated_df = evaluate_quality(docs, fit_log_ratios(docs.limit(0), docs))
    assert_rows(evaluated_df.select("log_ratio", "kept"), [(0.0, True)] * len(rows))


def test_predictions_match_held_out_labels_when_base_rules_pass(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)
    evaluated_df = jobs.apply_quality_rules(
        corpus.documents, corpus.labels.filter("doc_id % 2 = 0")
    )
    assert "Exchange" not in get_physical_plan(evaluated_df)
    held_out_df = evaluated_df.join(
        corpus.labels.filter("doc_id % 2 = 1"), "doc_id"
    ).filter("NOT base_failed")
    assert set(collect_rows(held_out_df.select("quality", "kept"))) == {
        (0, False),
        (1, True),
    }
