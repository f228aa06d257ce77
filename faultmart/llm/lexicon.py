"""Word normalisation and a learned lexicon of terms that indicate a document class."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.llm.texts import (
    TextParts,
    is_duplicate,
    factorize,
    iter_slices,
    split_words,
    to_numpy,
)
from faultmart.sources.scratch import materialize

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_REPEATED_VOWEL_PATTERN = "|".join(f"({letter}){{3,}}" for letter in "aeiou")

# A term is a full word with a trailing space, or a prefix of that with one of these lengths.
_STEM_LENGTHS = range(3, 9)
# Expected fraction of a true marker's occurrences that are in documents of its class.
_MARKER_PURITY = 0.98


@dataclass(frozen=True)
class Spellings:
    """The words in a batch of texts, with the raw and normalised form of each distinct spelling."""

    words: TextParts
    numbers: np.ndarray
    written: pa.Array
    plain: pa.Array
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spellings":
        """Lower-case and trim each word, and undo obfuscation (`1d10t`, `i.diot`, `idiooot`)."""
        words = split_words(texts)
        raw, codes = factorize(words.values)
        trimmed = pc.utf8_trim(pc.utf8_lower(raw), string.punctuation)
        is_obfuscated = pc.match_substring_regex(
            trimmed, rf"\pL[0-9@$*._]+\pL|{_REPEATED_VOWEL_PATTERN}"
        )
        restored = trimmed.filter(is_obfuscated)
        for symbol, letter in _LEETSPEAK_MAP.items():
            restored = pc.replace_substring(restored, symbol, letter)
        restored = pc.replace_substring_regex(
            restored, f"[*._]|{_REPEATED_VOWEL_PATTERN}", r"\1\2\3\4\5"
        )
        normalised = pc.replace_with_mask(trimmed, is_obfuscated, restored)
        return cls(words, codes, raw, normalised, to_numpy(is_obfuscated))

    def among(self, word_list: list[str]) -> np.ndarray:
        """Return a boolean mask of the words whose normalised form is in `word_list`."""
        return to_numpy(pc.is_in(self.plain, pa.array(word_list, pa.string())))[
            self.numbers
        ]


@dataclass(frozen=True)
class Lexicon:
    """Terms and their evidence scores: the log-odds of being a class marker rather than neutral."""

    terms: pa.Array
    evidence: np.ndarray

    def weigh(self, spellings: Spellings) -> np.ndarray:
        """Return the highest evidence score among each word's terms, or 0 if none match."""
        space, empty = (pa.scalar(text, spellings.plain.type) for text in (" ", ""))
        padded = pc.binary_join_element_wise(spellings.plain, empty, space)
        stems = (pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS)
        term_idx = pc.index_in(
            pa.concat_arrays([padded, *stems]), self.terms
        ).fill_null(-1)
        evidence = np.append(self.evidence, 0)[term_idx.to_numpy()]
        return evidence.reshape(len(_STEM_LENGTHS) + 1, -1).max(axis=0)[
            spellings.numbers
        ]


def count_terms(examples: DataFrame, known_markers: list[str]) -> DataFrame:
    """Count `positive` and `negative` occurrences per `term` and `fold` in the labelled texts.

    Words are deduplicated within each document. The empty term matches every word, so it holds the
    totals. Positive documents with multiple known markers are skipped: those markers already
    explain the label, so it should not be attributed to the other words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            spellings = Spellings.of(docs["text"])
            vocabulary, codes = factorize(spellings.plain)
            codes = codes[spellings.numbers]
            doc_idx = spellings.words.owner
            is_excluded = to_numpy(docs["label"]) & (
                spellings.words.count(spellings.among(known_markers)) > 1
            )
            keep_mask = (
                ~is_duplicate(doc_idx * len(vocabulary) + codes) & ~is_excluded[doc_idx]
            )
            table = pa.table(docs.select(["fold", "label"]).take(doc_idx[keep_mask]))
            table = table.append_column("word", vocabulary.take(codes[keep_mask]))
            yield from table.group_by(table.column_names).aggregate(
                [([], "count_all")]
            ).to_batches()

    word_counts = (
        examples.select("text", "fold", "label")
        .mapInArrow(
            count_words, "fold long, label boolean, word string, count_all long"
        )
        .groupBy("word", "fold")
        .agg(
            F.expr("sum(if(label, count_all, 0)) AS positive"),
            F.expr("sum(if(label, 0, count_all)) AS negative"),
        )
    )
    padded = F.concat("word", F.lit(" "))
    terms = F.array(
        padded, *(F.substring(padded, 1, length) for length in (0, *_STEM_LENGTHS))
    )
    return materialize(
        word_counts.withColumn("term", F.explode(F.array_distinct(terms)))
        .groupBy("term", "fold")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )


def learn_lexicon(counts: DataFrame, min_evidence: float, max_terms: int) -> Lexicon:
    """Build a lexicon from the highest-scoring terms in the output of `count_terms`.

    The evidence score is the log-likelihood ratio of two hypotheses: the term occurs almost only in
    positive documents, or it occurs in them at the base rate of all words.
    """
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("positive", "negative"))
    totals = counts.groupBy("term").agg(*sums)
    _, n_positive, n_negative = totals.filter("term = ''").first() or ("", 0, 0)
    base_rate = min((n_positive + 1) / (n_positive + n_negative + 2), _MARKER_PURITY)
    evidence = F.col("positive") * math.log(_MARKER_PURITY / base_rate)
    evidence += F.col("negative") * math.log((1 - _MARKER_PURITY) / (1 - base_rate))
    top_terms = (
        totals.select("term", evidence.alias("evidence"))
        .filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )
    terms = pa.array([row.term for row in top_terms], pa.string())
    return Lexicon(terms, np.array([row.evidence for row in top_terms]))
