"""Document scoring with an n-gram language model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), a token's probability is a mixture of the uniform distribution
and the maximum-likelihood estimate (MLE) of each order. Mixture weights are bucketed by the length
of the longest context seen in training and the log2 of its count. They are fitted by
expectation-maximisation (EM) on leave-one-document-out counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.llm.ngram_counts import (
    CHUNK_BYTES,
    CountedChunk,
    CountedCorpus,
    count_ngrams,
    releasing_shuffles,
)
from faultmart.llm.texts import count_occurrences

BUCKETS_PER_ORDER = 64
MAX_ORDER = 5

# Held-out tokens are aggregated by bucket and by their quantised estimates, one byte per estimate.
# Level 0 is probability 1, each later level is a constant factor smaller, and the last level is 0.
# This bounds the number of cells regardless of corpus size.
_LEVELS_PER_HALVING = 2
_ZERO_LEVEL = 255
_EM_TOLERANCE = 1e-6
_EM_ROUNDS = 1000


def _compute_ngram_estimates(
    counts: list[np.ndarray],
    doc_starts: np.ndarray,
    n_tokens: np.ndarray | int,
    n_docs: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each n-gram order."""
    buckets = np.zeros(len(counts[0]), np.int64)
    mles = [counts[0] / np.maximum(n_tokens, 1)]
    for length in range(1, len(counts)):
        context = np.roll(counts[length - 1], 1)
        context[doc_starts] = n_docs
        mles.append(counts[length] / np.maximum(context, 1))
        buckets = np.where(
            context > 0, length * BUCKETS_PER_ORDER + np.frexp(context)[1], buckets
        )
    return buckets, mles


def _count_held_out_events(
    counted: CountedChunk, n_tokens: int, n_docs: int
) -> pa.Table:
    """Count training tokens by bucket and quantised leave-one-document-out (LOO) estimates."""
    chunk = counted.chunk
    doc_idx = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
    is_training = chunk.training[doc_idx]
    loo_counts = [
        count - is_training * count_occurrences(doc_idx * len(doc_idx) + ngram)
        for ngram, count in zip(counted.ngrams, counted.counts, strict=True)
    ]
    loo_tokens = n_tokens - is_training * chunk.lengths[doc_idx]
    cells, mles = _compute_ngram_estimates(
        loo_counts, chunk.firsts, loo_tokens, n_docs - 1
    )
    for mle in mles:
        with np.errstate(divide="ignore"):
            level = np.minimum(
                np.rint(-_LEVELS_PER_HALVING * np.log2(mle)), _ZERO_LEVEL
            )
        cells = cells << 8 | level.astype(np.int64)
    return pa.table(
        list(np.unique(cells[is_training], return_counts=True)), ["cell", "tokens"]
    )


def fit_mixture_weights(probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights with EM, given one row of component probabilities per event.

    Each component gets a pseudocount of 1 so that no weight becomes zero.
    """
    weights = np.full(probabilities.shape[1], 1 / probabilities.shape[1])
    for _ in range(_EM_ROUNDS):
        expected_counts = (
            weights * ((counts / (probabilities @ weights)) @ probabilities) + 1
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit per-bucket interpolation weights for the uniform distribution and each n-gram order.

    Orders with an unseen context get weight 0. A bucket with no held-out tokens falls back to the
    next lower-count bucket, or to equal weights if there is none. With no training data, all weight
    goes to the uniform distribution.
    """
    order, size = corpus.order, corpus.size

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"][0].as_py()
        shifts = 8 * np.arange(order)[::-1][: bucket // BUCKETS_PER_ORDER + 1]
        levels = cells["cell"].to_numpy()[:, None] >> shifts & 255
        mles = np.where(levels < _ZERO_LEVEL, 0.5 ** (levels / _LEVELS_PER_HALVING), 0)
        components = np.insert(mles, 0, 1 / (size.vocabulary + 1), axis=1)
        weights = fit_mixture_weights(components, cells["tokens"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [weights]})

    cells = corpus.map_chunks(
        lambda counted: _count_held_out_events(counted, size.tokens, size.documents),
        "cell long, tokens long",
    )
    grouped = (
        cells.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", F.shiftright("cell", 8 * order))
        .groupBy("bucket")
    )
    with releasing_shuffles(cells.sparkSession):
        fitted = dict(
            grouped.applyInArrow(
                fit_bucket, "bucket long, weights array<double>"
            ).collect()
        )
    fitted.setdefault(0, [1.0, 0.0])

    weight_table = np.zeros((order * BUCKETS_PER_ORDER, order + 1))
    for length in range(order):
        weights = [1 / (length + 2)] * (length + 2)
        for bucket in range(
            length * BUCKETS_PER_ORDER, (length + 1) * BUCKETS_PER_ORDER
        ):
            weights = fitted.get(bucket, weights)
            weight_table[bucket, : length + 2] = weights
    return weight_table


def score_corpus(
    corpus: CountedCorpus, weights: np.ndarray, pseudocount: float = 0.1
) -> DataFrame:
    """Score documents using precomputed counts and weights; see `score_documents` for columns."""
    size = corpus.size

    def score_chunk(counted: CountedChunk) -> pa.Table:
        chunk, unigrams = counted.chunk, counted.counts[0]
        buckets, mles = _compute_ngram_estimates(
            counted.counts, chunk.firsts, size.tokens, size.documents
        )
        components = [1 / (size.vocabulary + 1), *mles]
        probs = sum(
            weights[buckets, n] * component for n, component in enumerate(components)
        )
        base_probs = (unigrams + pseudocount) / (
            size.tokens + pseudocount * (size.vocabulary + 1)
        )
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "training": chunk.training,
                "n_tokens": chunk.lengths,
                "n_known": np.add.reduceat(unigrams > 0, chunk.firsts, dtype=np.int64),
                "train_tokens": np.full(len(chunk.lengths), size.tokens),
                "base_score": np.add.reduceat(np.log10(base_probs), chunk.firsts),
                "score": np.add.reduceat(np.log10(probs), chunk.firsts),
            }
        )

    scored = corpus.map_chunks(
        score_chunk,
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def score_documents(
    docs: DataFrame, training: Column, order: int = 3, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Train a model on the documents where `training` is true, then score all documents.

    Text is split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. All
    out-of-vocabulary words map to one extra token type. The output has `doc_id`, `training`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (log10 probability of
    the full text), `perplexity` and `base_score` (a unigram baseline with add-0.1 smoothing).
    Training documents contribute to the counts, so they score higher than unseen ones would.

    Null text yields only the end token. Duplicate rows and rows with null ids are all counted and
    returned. With no training documents, every score is 0. Other columns are ignored.

    `chunk_bytes` sets how much text a task processes at a time and does not affect the scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    corpus = count_ngrams(docs, training, order, chunk_bytes)
    return score_corpus(corpus, fit_weights(corpus))
