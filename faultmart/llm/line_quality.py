"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultmart.llm.crf import BAD, GOOD, UNKNOWN, ChainModel, fit_chain, minimise
from faultmart.llm.examples import labelled_sample
from faultmart.llm.texts import (
    TextParts,
    build_byte_class_table,
    count_byte_classes,
    flatten_bytes,
    hash_values,
    is_duplicate,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    batched_udf,
    split_lines,
    split_words,
    to_numpy,
    sanitize_text,
)
from faultmart.sources.scratch import materialize

_SYMBOL, _CAPITAL, _DIGIT, _SPACE, _STOP, _EXCLAMATION, _PAUSE = range(1, 8)
_BYTE_CLASS = build_byte_class_table(
    string.punctuation.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".?",
    b"!",
    b",;:'\"()-",
)
_N_FEATURES = 14
# Scale up the small ratio features. Otherwise the L2 penalty would favour binary features that a
# single character can flip.
_SHARE_SCALE = 8


def line_features(lines: TextParts) -> np.ndarray:
    """Compute per-line features: length, character classes, repetition and first/last character.

    Character class ratios are square-root transformed to separate a few symbols from none.
    """
    data, offsets = flatten_bytes(pc.ascii_trim_whitespace(lines.values))
    class_counts = count_byte_classes(lines.values, _BYTE_CLASS)
    words = split_words(lines.values)
    keys, n_words = words.keys(), words.count()
    ratios = [
        np.sqrt(class_counts[:, 1:] / class_counts.sum(axis=1, keepdims=True)),
        words.count(is_duplicate(keys)) / n_words,
        words.count(np.diff(keys, prepend=-1) == 0) / n_words,
    ]
    return np.column_stack(
        [
            _SHARE_SCALE * np.column_stack(ratios),
            np.log10(np.diff(offsets)) - 2,
            words.count(pc.binary_length(words.values).to_numpy() <= 3) / n_words,
            _BYTE_CLASS[data[offsets[:-1]]] == _CAPITAL,
            _BYTE_CLASS[data[offsets[1:] - 1]] == _STOP,
            is_duplicate(lines.keys()),
        ]
    ).astype(np.float32)


def add_context_features(features: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Add a bias term, then append the previous and next line's features.

    Context features are zero-padded at document boundaries.
    """
    current = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    previous = (
        np.roll(current, 1, axis=0) * (np.diff(doc_idx, prepend=-1) == 0)[:, None]
    )
    following = (
        np.roll(current, -1, axis=0) * (np.diff(doc_idx, append=-1) == 0)[:, None]
    )
    return np.hstack([current, previous, following])


def weak_line_labels(
    is_good_doc: np.ndarray, doc_idx: np.ndarray, sizes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Derive weak line labels from document labels.

    A line that appears in any good document is `GOOD` everywhere. In a bad document, the remaining
    lines are labelled `BAD`, longest first, until half of their total length is covered. The rest
    are `UNKNOWN`.
    """
    in_good_doc = np.isin(hashes, hashes[is_good_doc[doc_idx]])
    weights = np.where(in_good_doc, 0, sizes)
    order = np.lexsort((-weights, doc_idx))
    totals = np.bincount(doc_idx, weights, len(is_good_doc))
    offsets = np.empty(len(doc_idx))
    offsets[order] = (
        lengths_to_offsets(weights[order])[:-1] - lengths_to_offsets(totals)[doc_idx]
    )
    return np.select([in_good_doc, 2 * offsets < totals[doc_idx]], [GOOD, BAD], UNKNOWN)


def _good_text_fractions(
    probs: np.ndarray, sizes: np.ndarray, doc_idx: np.ndarray, n_docs: int
) -> np.ndarray:
    """Return the length-weighted mean of the line marginals for each document."""
    return np.bincount(doc_idx, probs * sizes, n_docs) / np.maximum(
        np.bincount(doc_idx, sizes, n_docs), 1
    )


def _calibrated_probabilities(
    fractions: np.ndarray, calibration: np.ndarray
) -> np.ndarray:
    """Apply logistic calibration to the fractions. All-zero parameters approximate the identity."""
    slope_delta, intercept = calibration
    return (1 + np.tanh(((4 + slope_delta) * (fractions - 0.5) + intercept) / 2)) / 2


def _fit_calibration(
    fractions: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.01
) -> np.ndarray:
    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        errors = _calibrated_probabilities(fractions, params) - labels
        value = (
            l2_penalty * (params @ params) / 2 - np.log(1 + 1e-12 - abs(errors)).sum()
        )
        return (
            value,
            np.array([errors @ (fractions - 0.5), errors.sum()]) + l2_penalty * params,
        )

    return minimise(loss, np.zeros(2))


@dataclass(frozen=True)
class QualityModel:
    """A fitted line-level CRF and a calibration from good-text fraction to document score."""

    chain: ChainModel
    calibration: np.ndarray

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        lines, line_numbers = split_lines(texts)
        features = add_context_features(line_features(lines), lines.owner)
        probs = self.chain.marginals(features, lines.count())
        sizes = pc.utf8_length(lines.values).to_numpy()
        fractions = _good_text_fractions(probs, sizes, lines.owner, len(texts))
        return to_struct_array(
            lines=to_list_array(
                to_struct_array(line=line_numbers, good=probs), lines.count()
            ),
            good_share=fractions,
            score=_calibrated_probabilities(fractions, self.calibration)
            * (lines.count() > 0),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the `lines`, `good_share` and `score` columns without a shuffle.

        `lines` holds the zero-based number of each non-blank line and the probability that it is
        `good`. `good_share` is the length-weighted mean of these probabilities. `score` increases
        with `good_share` and is the calibrated probability that the document is labelled good.

        Null or blank text has no lines and scores 0. Each row is scored independently, using only
        its text. Existing columns with these names are replaced, and all others are preserved.
        """
        schema = "lines array<struct<line: long, good: double>>, good_share double, score double"
        result = batched_udf(self._assess, schema)(sanitize_text())
        return docs.withColumns(
            {name: result[name] for name in ("lines", "good_share", "score")}
        )


def _extract_features(texts: pa.Array) -> pa.StructArray:
    lines = split_lines(texts)[0]
    return to_struct_array(
        features=to_list_array(
            line_features(lines).ravel(), lines.count() * _N_FEATURES
        ),
        sizes=to_list_array(
            pc.utf8_length(lines.values).cast(pa.int64()), lines.count()
        ),
        hashes=to_list_array(hash_values(lines.values).view(np.int64), lines.count()),
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Train on the `quality` labels of at most `max_examples` documents; see `labelled_sample`.

    Whole documents are selected in ascending order of line count, up to `max_lines` lines in total.
    Only their line features are collected to the driver. With no training data, every non-blank
    text scores 0.5.
    """
    schema = "features array<float>, sizes array<long>, hashes array<long>"
    examples = materialize(
        labelled_sample(docs, labels, "quality", max_examples)
        .withColumn("lines", batched_udf(_extract_features, schema)("text"))
        .select("doc_id", "label", "lines.*")
    )
    cumulative_lines = F.sum("n_lines").over(Window.orderBy("n_lines", "doc_id"))
    selected_docs = (
        examples.select("doc_id", F.size("sizes").alias("n_lines"))
        .withColumn("so_far", cumulative_lines)
        .filter(F.col("so_far") <= max_lines)
    )
    table = (
        examples.join(F.broadcast(selected_docs), "doc_id").toArrow().sort_by("doc_id")
    )

    lengths = to_numpy(table["n_lines"])
    doc_idx = np.repeat(np.arange(len(table)), lengths)
    features, sizes, hashes = (
        to_numpy(pc.list_flatten(table[name]))
        for name in ("features", "sizes", "hashes")
    )
    is_good_doc = to_numpy(table["label"])
    features = add_context_features(features.reshape(-1, _N_FEATURES), doc_idx).astype(
        np.float64
    )
    crf = fit_chain(
        features, weak_line_labels(is_good_doc, doc_idx, sizes, hashes), lengths
    )
    fractions = _good_text_fractions(
        crf.marginals(features, lengths), sizes, doc_idx, len(table)
    )
    return QualityModel(crf, _fit_calibration(fractions, is_good_doc))
