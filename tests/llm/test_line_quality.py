"""Tests for the CRF against brute-force enumeration, and for quality scores on held-out labels."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from faultmart.llm import jobs
from faultmart.llm.corpus import Corpus
from faultmart.llm.crf import BAD, GOOD, UNKNOWN, Chains, fit_chain
from faultmart.llm.line_quality import fit_quality, weak_line_labels
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.documents import documents, edge_case_rows, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 6, 3])
    emissions = rng.normal(size=(13, 2))
    transitions = rng.normal(size=(2, 2))
    log_partition = 0.0
    marginals = np.zeros((13, 2))
    transition_counts = np.zeros((2, 2))
    for start, end in pairwise(np.cumsum([0, *lengths])):
        indices, paths = np.arange(start, end), [
            list(p) for p in product((0, 1), repeat=end - start)
        ]
        scores = [
            emissions[indices, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        weights = np.exp(scores)
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = Chains(lengths).forward_backward(emissions, transitions)
    assert all(map(np.allclose, actual, (log_partition, marginals, transition_counts)))


def test_crf_infers_label_from_neighbours_when_features_are_zero():
    labels = np.tile([GOOD, GOOD, UNKNOWN, GOOD, BAD, UNKNOWN, BAD, BAD], 20)
    features = np.tile([1.0, 0, 0, 1, -1, 0, 0, -1], 20)[:, None]
    model = fit_chain(features, labels, np.full(40, 4))
    good_probs = model.marginals(
        np.array([[1.0], [0], [1], [-1], [0], [-1]]), np.array([3, 3])
    )
    assert good_probs[1] > 0.9 and good_probs[4] < 0.1


def test_weak_labels_flag_longest_lines_unique_to_bad_document():
    doc_indices = np.array([0, 0, 1, 1, 1, 1])
    sizes = np.array([90, 5, 90, 10, 30, 25])
    labels = weak_line_labels(
        np.array([True, False]), doc_indices, sizes, np.array([1, 2, 1, 3, 4, 5])
    )
    assert list(labels) == [GOOD, GOOD, GOOD, UNKNOWN, BAD, BAD]


def test_flags_corrupted_lines_and_scores_edge_case_rows(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)
    model = fit_quality(corpus.documents, corpus.labels)
    clean = generate_prose(Random(1), 12).replace("\n", " ")
    # Deliberately corrupted text.
    corrupted = "### ".join(generate_prose(Random(2), 60).split())
    rows = [(1000, f"{clean}\n\n{corrupted}"), *edge_case_rows()]
    scored_rows = model.score(documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        lines = (row.text or "").split("\n")
        sizes = [len(lines[line.line]) for line in row.lines]
        expected_share = np.dot(sizes, [line.good for line in row.lines]) / max(
            sum(sizes), 1
        )
        assert row.good_share == pytest.approx(expected_share) and row.path == "extra"
        assert 0 <= row.score <= bool(sizes)
    [mixed_doc] = (row for row in scored_rows if row.doc_id == 1000)
    assert [(line.line, line.good > 0.5) for line in mixed_doc.lines] == [
        (0, True),
        (2, False),
    ]
    assert mixed_doc.score < 0.3


@pytest.mark.parametrize("rows", [[], [(1, 0)]], ids=["no labels", "too many lines"])
def test_score_defaults_to_half_without_training_examples(spark, rows):
    docs = documents(spark, [(1, "a\nb\nc"), (2, None)])
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, rows), max_lines=2)
    assert_rows(model.score(docs).select("doc_id", "score"), [(1, 0.5), (2, 0.0)])
    assert model.score(docs.limit(0)).isEmpty()


def test_predicts_held_out_labels_on_sample_corpus(spark, medium_dir):
    scored_df = jobs.quality_scores(spark, medium_dir).filter("held_out")
    pairs = collect_rows(
        scored_df.join(Corpus(spark, medium_dir).labels, "doc_id")[
            "quality", "predicted"
        ]
    )
    assert np.mean([label == predicted for label, predicted in pairs]) > 0.97
