"""Quality filtering based on text statistics and similarity to a trusted corpus.

Similarity is the importance weight from Xie et al. (2023), "Data Selection for Language Models via
Importance Resampling", normalized per n-gram and thresholded instead of used for sampling.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faultmart.llm.texts import (
    TextParts,
    build_byte_class_table,
    to_binary_array,
    flatten_bytes,
    hash_pairs,
    hash_values,
    is_duplicate,
    factorize,
    count_occurrences,
    to_struct_array,
    batched_udf,
    iter_slices,
    split_lines,
    split_words,
    sanitize_text,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = build_byte_class_table(b"#*$%&|<>")
_BYTE_CLASS = build_byte_class_table(
    string.whitespace.encode(), string.punctuation.encode()
)
_WHITESPACE_CLASS = 1


def _tokens(texts: pa.Array) -> TextParts:
    """Split texts into runs of punctuation and runs of other non-whitespace characters."""
    data, offsets = flatten_bytes(texts)
    classes = _BYTE_CLASS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    text_index = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets))
    )
    is_token = classes[bounds[:-1]] != _WHITESPACE_CLASS
    return TextParts(
        to_binary_array(data, bounds).filter(is_token), text_index[is_token], len(texts)
    )


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = _tokens(texts)
    vocabulary, codes = factorize(tokens.values)
    unigrams = hash_values(vocabulary)[codes]
    same_text = tokens.owner[1:] == tokens.owner[:-1]
    hashes = np.concatenate(
        [unigrams, hash_pairs(unigrams[:-1], unigrams[1:])[same_text]]
    )
    text_index = np.concatenate([tokens.owner, tokens.owner[1:][same_text]])
    return text_index, (hashes % np.uint64(n_buckets)).astype(np.int64)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per bucket across all documents, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for rows in iter_slices(batch[0]):
                counts += np.bincount(
                    hashed_ngrams(batch[0][rows], n_buckets)[1], minlength=n_buckets
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_buckets)


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = 10_000, smoothing: float = 2.0
) -> np.ndarray:
    """Estimate the log ratio of trusted to raw probability for each n-gram hash bucket.

    All documents in both corpora are counted, including duplicates. Smoothing adds `smoothing` to
    each bucket of the trusted multinomial and a proportional pseudocount to the raw one, so sparse
    buckets stay neutral. If either corpus has no words, all log ratios are 0.
    """
    target = _bucket_counts(trusted, n_buckets)
    background = _bucket_counts(raw, n_buckets)
    if not background.any():
        return np.zeros(n_buckets)
    expected = background * (target.sum() / background.sum())
    return np.log((target + smoothing) / (expected + smoothing))


def _in_repeated_window(words: TextParts) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    distinct_keys, codes = factorize(words.keys())
    bigram_codes = factorize(codes[:-2] * len(distinct_keys) + codes[1:-1])[1]
    # Codes are unique to each text, so a trigram that spans two texts can occur only once.
    repeat_starts = np.flatnonzero(
        count_occurrences(bigram_codes * len(distinct_keys) + codes[2:]) > 1
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _mean_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    text_index, buckets = hashed_ngrams(texts, len(log_ratios))
    n_ngrams = np.bincount(text_index, minlength=len(texts))
    return np.bincount(text_index, log_ratios[buckets], len(texts)) / np.maximum(
        n_ngrams, 1
    )


def _compute_text_stats(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    log_ratio = _mean_log_ratios(texts, log_ratios)
    words, (lines, _) = split_words(texts), split_lines(texts)
    data, offsets = flatten_bytes(texts)
    return to_struct_array(
        n_words=words.count(),
        word_chars=words.total(pc.utf8_length(words.values).to_numpy()).astype(
            np.int64
        ),
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)),
        n_dup_lines=lines.count(is_duplicate(lines.keys())),
        n_repeat_words=words.count(_in_repeated_window(words)),
        log_ratio=log_ratio,
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text statistics and quality flags to each document, without a shuffle.

    - `n_words` and `word_chars`: counts of words (split on ASCII whitespace) and their code points.
    - `n_symbols`: number of characters in the set `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in trigrams that occur more than once in the text.
    - `base_failed`: the text has too few words or too many repeated words.
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams; 0 if it has none.
    - `kept`: the base rules pass and `log_ratio` is at least `threshold`.

    Typical text scores about 0 when the raw corpus is mostly clean, so the default threshold leaves
    a margin. Each row is evaluated independently on its full text, regardless of id; a null text is
    treated as empty and fails. Columns with these names are overwritten; all others are preserved.
    """
    stats_schema = (
        ", ".join(f"{name} long" for name in STATISTICS) + ", log_ratio double"
    )
    stats = batched_udf(
        lambda texts: _compute_text_stats(texts, log_ratios), stats_schema
    )(sanitize_text())
    n_words = stats["n_words"]
    base_failed = (n_words < min_words) | (
        100 * stats["n_repeat_words"] > max_repeat_percent * n_words
    )
    return docs.withColumns(
        {name: stats[name] for name in (*STATISTICS, "log_ratio")}
        | {
            "base_failed": base_failed,
            "kept": ~base_failed & (stats["log_ratio"] >= threshold),
        }
    )
