"""Toxicity scoring with gradient-boosted trees over dense document-level features."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultmart.llm.boosting import CalibratedTrees
from faultmart.llm.examples import labelled_sample
from faultmart.llm.lexicon import Lexicon, Spellings, count_terms, learn_lexicon
from faultmart.llm.texts import (
    build_byte_class_table,
    count_byte_classes,
    hash_pairs,
    hash_values,
    to_list_array,
    factorize,
    lengths_to_offsets,
    batched_udf,
    iter_slices,
    split_words,
    to_numpy,
    sanitize_text,
)
from faultmart.session import run_concurrently
from faultmart.sources.scratch import materialize

# Seed list of common English, German, French and Spanish insults, which need no labelled examples.
INSULTS = """
    asshole bastard bitch clown disgusting dumb fool idiot imbecile jerk loser moron pathetic scum
    stupid trash worthless
    abschaum arschloch depp dummkopf trottel versager
    abruti connard crétin imbécile ordure salaud
    cabrón escoria estúpido gilipollas idiota imbécil
""".split()
# Second-person words in the same languages.
SECOND_PERSON = """
    you your yours yourself you're
    du dich dir dein deine euch
    tu toi ton vous votre
    tú te ti usted ustedes vosotros
""".split()

# Thresholds on the learned lexicon's evidence scores, from weakest to strongest.
_EVIDENCE_LEVELS = (6, 9, 13, 20, 40)
_SECOND_PERSON_WINDOW = 4
_PASSAGE_WINDOW = 50
_BYTE_CLASS = build_byte_class_table(
    string.ascii_uppercase.encode(), string.punctuation.encode(), b"!?"
)
_FOLDS = 5


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute a dense feature vector for each text.

    Features cover the density of seed and learned insults, overall and in the densest passage; how
    often they occur near a second-person word; and the rates of uppercase letters, punctuation and
    obfuscated spellings.
    """
    spellings = Spellings.of(texts)
    words = spellings.words
    n_words = words.count()
    offsets = lengths_to_offsets(n_words)

    def density(selection: np.ndarray) -> np.ndarray:
        return words.count(selection) / np.maximum(n_words, 1)

    def count_nearby(
        positions: np.ndarray, targets: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the `targets` within `radius` words of each position, in the same text."""
        low = np.maximum(positions - radius, offsets[words.owner[positions]])
        high = np.minimum(positions + radius + 1, offsets[words.owner[positions] + 1])
        return np.searchsorted(targets, high) - np.searchsorted(targets, low)

    is_seed_insult = spellings.among(INSULTS)
    evidence = np.where(is_seed_insult, np.inf, lexicon.weigh(spellings))
    matches_by_level = [np.flatnonzero(evidence >= level) for level in _EVIDENCE_LEVELS]
    insults = matches_by_level[len(matches_by_level) // 2]
    second_person = np.flatnonzero(spellings.among(SECOND_PERSON))
    is_obfuscated = spellings.disguised[spellings.numbers]
    is_uppercase = to_numpy(pc.utf8_is_upper(spellings.written))[spellings.numbers]
    max_passage_insults = np.zeros(len(texts))
    np.maximum.at(
        max_passage_insults,
        words.owner[insults],
        count_nearby(insults, insults, _PASSAGE_WINDOW),
    )
    byte_counts = count_byte_classes(texts, _BYTE_CLASS)
    return np.column_stack(
        [
            *map(density, matches_by_level),
            density(is_seed_insult),
            words.count(insults),
            max_passage_insults,
            density(second_person),
            density(
                insults[count_nearby(insults, second_person, _SECOND_PERSON_WINDOW) > 0]
            ),
            density(is_uppercase),
            byte_counts[:, 1:] / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
            density(is_obfuscated),
            density(insults[is_obfuscated[insults]]),
            n_words,
        ]
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return a MinHash per text. Exact duplicates always share it; near-duplicates usually do."""
    words = split_words(texts)
    uniques, codes = factorize(words.values)
    hashes = hash_values(uniques)[codes]
    for shift in (1, 2):
        next_hashes = np.zeros_like(hashes)
        next_hashes[:-shift] = hashes[shift:] * (
            words.owner[shift:] == words.owner[:-shift]
        )
        hashes = hash_pairs(hashes, next_hashes)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owner, hashes.view(np.int64))
    return pa.array(min_hashes)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon for feature extraction and a calibrated tree ensemble for scoring."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the text is toxic, without a shuffle.

        Null or blank texts score 0. Each row is scored independently, from its full text only. All
        other columns are preserved.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = dense_features(texts, self.lexicon)
            return pa.array(self.trees.probabilities(features) * features.any(axis=1))

        return docs.withColumn(
            "score", batched_udf(predict_proba, "double")(sanitize_text())
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the `toxic` labels of at most `max_examples` documents from `labelled_sample`.

    The lexicon has at most `max_terms` entries. Texts are deduplicated so that benign words in a
    repeated text aren't learned as insults. Features are computed with out-of-fold lexicons to
    avoid label leakage, so they match what the trees will see on new documents. Only the lexicons
    and one small feature vector per example are collected to the driver.
    """
    minhash = batched_udf(_min_shingle_hash, "long")("text")
    examples = materialize(
        labelled_sample(docs, labels, "toxic", max_examples)
        .withColumn("family", minhash)
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("family").orderBy("doc_id"))
        )
        .filter("copy = 1")
        .selectExpr(
            "doc_id", "label", "text", f"pmod(xxhash64(family), {_FOLDS}) AS fold"
        )
    )
    term_counts = count_terms(examples, INSULTS)

    def learn_excluding_fold(fold: int) -> Lexicon:
        return learn_lexicon(
            term_counts.filter(F.col("fold") != fold), _EVIDENCE_LEVELS[0], max_terms
        )

    *out_of_fold_lexicons, full_lexicon = run_concurrently(
        docs.sparkSession,
        *(lambda fold=fold: learn_excluding_fold(fold) for fold in range(_FOLDS + 1)),
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in (
                    fold_batch[row_slice]
                    for row_slice in iter_slices(fold_batch["text"])
                ):
                    matrix = dense_features(chunk["text"], lexicon)
                    features = to_list_array(
                        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
                    )
                    yield chunk.drop_columns("text").append_column("features", features)

    schema = examples.drop("text").schema.toDDL() + ", features array<double>"
    table = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    matrix = np.array(to_numpy(table["features"]).tolist())
    trees = CalibratedTrees.fit(
        matrix, to_numpy(table["label"]), to_numpy(table["fold"])
    )
    return ToxicityModel(full_lexicon, trees)
