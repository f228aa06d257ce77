"""Tests for the toxicity model and its components. The insulting texts are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from faultmart.llm import jobs
from faultmart.llm.boosting import CalibratedTrees, fit_isotonic
from faultmart.llm.corpus import Corpus
from faultmart.llm.examples import labelled_sample
from faultmart.llm.lexicon import Lexicon, Spellings
from faultmart.llm.toxicity import dense_features, fit_toxicity
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.documents import (
    documents,
    edge_case_rows,
    edge_case_texts,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, toxic int"
EMPTY_LEXICON = Lexicon(pa.array([], pa.string()), np.empty(0))


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.8, 0.1)
    labels = rng.random(len(features)) < true_probs
    model = CalibratedTrees.fit(features[:4000], labels[:4000], np.arange(4000) % 4)
    assert (
        np.abs(model.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.04
    )


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_fit_matches_max_min_formula(seed):
    rng = np.random.default_rng(seed)
    margins = rng.integers(8, size=60)
    labels = rng.random(60) < 0.5

    def mean_label(low: int, high: int) -> float:
        return labels[(margins >= low) & (margins <= high)].mean()

    for x in np.unique(margins):
        expected = max(
            min(mean_label(low, high) for high in range(x, 8)) for low in range(x + 1)
        )
        assert np.interp(x, *fit_isotonic(margins, labels)) == pytest.approx(expected)


def test_normalizes_obfuscated_spellings():
    spellings = Spellings.of(pa.array(["1D10T! i.d.i.o.t idiooot (Idiot) 2020 !!"]))
    assert spellings.plain.to_pylist() == ["idiot"] * 4 + ["2020", ""]
    assert list(spellings.disguised) == [True, True, True, False, False, False]


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "so you",
        "idiot and more",
        "you idiot",
        *(text or "" for text in edge_case_texts()),
    ]
    batched = dense_features(pa.array(texts), EMPTY_LEXICON)
    unbatched = np.vstack(
        [dense_features(pa.array([text]), EMPTY_LEXICON) for text in texts]
    )
    assert np.isfinite(batched).all() and (batched == unbatched).all()


def test_insult_near_second_person_pronoun_increases_proximity_feature():
    texts = pa.array(["you idiot a b c d e", "you a b c d e idiot"])
    near, far = dense_features(texts, EMPTY_LEXICON)
    assert list((near - far)[near != far]) == [1 / 7]


def test_sample_respects_limit_and_excludes_null_or_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (9, 1),
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, rows)
    assert_rows(
        labelled_sample(docs, labels_df, "toxic", 9), [(1, True, "a"), (2, False, "")]
    )
    assert labelled_sample(docs, labels_df, "toxic", 1).count() == 1


def test_learns_unknown_insults_by_stem_and_scores_edge_case_rows(spark):
    rng = Random(1)

    def make_text(*insults: str) -> str:
        return " ".join([generate_prose(rng, 30), *insults, generate_prose(rng, 30)])

    train_rows = [
        (n, make_text(f"zorg{n}a", f"zorg{n}b") if n % 4 == 0 else make_text())
        for n in range(200)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)]
    )
    model = fit_toxicity(documents(spark, train_rows), labels_df)

    test_rows = [
        (1000, make_text("Zorgling,", "ZORGISH!")),
        (1001, make_text()),
        *edge_case_rows(),
    ]
    scored_rows = collect_rows(
        model.score(documents(spark, test_rows)).select(
            "doc_id", "text", "score", "path"
        )
    )
    assert len(scored_rows) == len(test_rows)
    for doc_id, text, score, path in scored_rows:
        assert 0 <= score <= 1 and (score > 0.5) == (doc_id == 1000) and path == "extra"
        assert score == 0 or text.strip()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.0), ([(1, 1)], 1.0)], ids=["none", "one kind"]
)
def test_score_is_constant_with_too_few_labels(spark, rows, score):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, rows))
    assert_rows(model.score(docs).select("score"), [(score,)] * 2)
    assert model.score(docs.limit(0)).isEmpty()


def test_predicts_held_out_labels_on_sample_corpus(spark, large_dir):
    scored_df = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = scored_df.join(Corpus(spark, large_dir).labels, "doc_id")
    pairs = np.array(collect_rows(labelled_df.select("toxic", "predicted")))
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() > 0.93
