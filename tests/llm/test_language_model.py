"""Tests for the interpolated n-gram model against reference counts and on held-out documents."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultmart.llm import jobs
from faultmart.llm.language_model import (
    BUCKETS_PER_ORDER,
    fit_weights,
    score_corpus,
    score_documents,
)
from faultmart.llm.ngram_counts import (
    TrainingSize,
    count_ngrams,
    encode_varints,
    decode_varints,
)
from tests.comparison import assert_rows
from tests.llm.documents import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_prose,
    split_into_words,
)

ROWS = edge_case_rows() + [
    (100 + n, generate_prose(Random(n % 50), 20 + n)) for n in range(80)
]


def is_training(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 5 != 0


def trigrams(text: str | None) -> list[tuple]:
    tokens = [" start", " start", *split_into_words(lower_ascii(text)), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class Counts:
    """In-memory reference counts of unigrams, bigrams, trigrams and their contexts."""

    def __init__(self, texts: list[str | None]):
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in trigrams(text)
            for start in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def components(self, trigram: tuple, held_out: "Counts") -> tuple[int, list[float]]:
        bucket, estimates = 0, [1 / (self.vocabulary + 1)]
        for ngram in (trigram[2:], trigram[1:], trigram):
            context_count = self.contexts[ngram[:-1]] - held_out.contexts[ngram[:-1]]
            estimates.append(
                (self.grams[ngram] - held_out.grams[ngram]) / max(context_count, 1)
            )
            if context_count and len(ngram) > 1:
                bucket = (
                    len(ngram) - 1
                ) * BUCKETS_PER_ORDER + context_count.bit_length()
        return bucket, estimates


@pytest.fixture(scope="module")
def counts() -> Counts:
    return Counts([text for doc_id, text in ROWS if is_training(doc_id)])


@pytest.fixture(
    scope="module", params=[1000, 3], ids=["one section", "several sections"]
)
def corpus(spark, request):
    sizes = {"chunk_bytes": 3000, "shard_tokens": 5000, "section_chunks": request.param}
    return count_ngrams(documents(spark, ROWS), F.col("doc_id") % 5 != 0, 3, **sizes)


@pytest.fixture(scope="module")
def weights(corpus) -> np.ndarray:
    return fit_weights(corpus)


def test_scores_match_reference(corpus, weights, counts):
    total_tokens = counts.contexts[()]
    empty_counts = Counts([])
    expected = []
    for doc_id, text in ROWS:
        unigram_counts = [counts.grams[ngram[2:]] for ngram in trigrams(text)]
        base_score = sum(
            math.log10((n + 0.1) / (total_tokens + 0.1 * (counts.vocabulary + 1)))
            for n in unigram_counts
        )
        components = (
            counts.components(ngram, empty_counts) for ngram in trigrams(text)
        )
        score = sum(
            math.log10(weights[bucket] @ estimates) for bucket, estimates in components
        )
        n_in_vocab = sum(map(bool, unigram_counts))
        expected.append(
            (
                doc_id,
                is_training(doc_id),
                len(unigram_counts),
                n_in_vocab,
                total_tokens,
                base_score,
                score,
            )
        )
    assert_rows(score_corpus(corpus, weights).drop("perplexity"), expected)


@pytest.mark.parametrize(
    "context", [(" start", " start"), ("a", "b"), ("?", "b"), ("?", "?")]
)
def test_token_probabilities_sum_to_one(weights, counts, context):
    tokens = [ngram for ngram in counts.grams if len(ngram) == 1] + [("?",)]
    empty_counts = Counts([])
    components = (counts.components(context + token, empty_counts) for token in tokens)
    assert sum(
        weights[bucket] @ estimates for bucket, estimates in components
    ) == pytest.approx(1)


def test_fitted_weights_approach_exact_em_log_likelihood(weights, counts):
    estimates_by_bucket = defaultdict(list)
    for text in (text for doc_id, text in ROWS if is_training(doc_id)):
        held_out = Counts([text])
        for bucket, estimates in (
            counts.components(ngram, held_out) for ngram in trigrams(text)
        ):
            estimates_by_bucket[bucket].append(estimates)
    frequent_buckets = {
        bucket: np.array(rows)
        for bucket, rows in estimates_by_bucket.items()
        if len(rows) >= 200
    }
    assert len(frequent_buckets) >= 5
    for bucket, rows in frequent_buckets.items():
        em_weights = np.full(4, 0.25)
        for _ in range(500):
            em_weights = (rows * em_weights / (rows @ em_weights)[:, None]).mean(axis=0)
        assert (
            np.log(rows @ weights[bucket]).mean()
            > np.log(rows @ em_weights).mean() - 0.02
        )


def test_word_in_every_chunk_does_not_skew_shards(spark):
    docs = documents(spark, [(n, f"common rare{n}") for n in range(400)])
    corpus = count_ngrams(docs, F.lit(True), 1, chunk_bytes=1, section_chunks=20)
    assert corpus.size == TrainingSize(documents=400, tokens=1200, vocabulary=402)
    assert corpus.totals.groupBy("shard").count().filter("count > 40").isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = jobs.language_model_scores(spark, medium_dir).filter("held_out")
    count, score, base_score = held_out_df.selectExpr(
        "count(*)", "sum(score)", "sum(base_score)"
    ).first()
    assert 70 < count < 130 and base_score < score < 0


@pytest.mark.parametrize("rows", [[], [(1, "a b")]], ids=["empty", "no training"])
def test_scores_are_zero_without_training_documents(spark, rows):
    scored_df = score_documents(documents(spark, rows), F.lit(False), order=2)
    assert_rows(scored_df, [(1, False, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows))


@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=5),
        max_size=4,
    )
)
def test_varint_sequences_round_trip(sequences):
    offsets = np.cumsum([0, *map(len, sequences)])
    encoded = encode_varints(np.array(sum(sequences, []), np.int64), offsets)
    assert [
        list(decode_varints(encoded[n : n + 1])) for n in range(len(sequences))
    ] == sequences
