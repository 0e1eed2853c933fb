"""Tests for the toxicity classifier chain on held-out documents. All toxic words are synthetic."""

from random import Random

import numpy as np
import pytest

from spinledger.llm import toxicity
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
)

CATEGORIES = ["rude", "menacing", "toxic"]
LABELS_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


def get_true_labels(doc_id: int) -> tuple[int, ...]:
    rude, menacing = doc_id % 4 == 0, doc_id % 5 == 0
    return int(rude), int(menacing), int(rude or menacing)


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents whose toxic words share a stem per category but rarely a suffix."""
    rng, texts = Random(0), {}
    for doc_id in range(600):
        stems = [
            stem
            for stem, has_label in zip(("grxz", "Zyqq"), get_true_labels(doc_id))
            if has_label
        ]
        toxic_words = [f"{stem}{generate_text(rng, 1)}," for stem in stems * 2]
        texts[doc_id] = " ".join(
            [generate_text(rng, rng.choice([20, 60, 200, 3000])), *toxic_words]
        )
    texts |= dict(
        enumerate([generate_text(rng, 30_000) + " grxzo grxzi", *EDGE_CASE_TEXTS], 1000)
    )
    return create_documents_df(spark, texts, (0, texts[0]), (None, "grxz"))


def fit_classifier_chain(spark, docs, label_rows):
    sample = toxicity.build_training_sample(
        docs, create_df(spark, LABELS_SCHEMA, label_rows), CATEGORIES
    )
    return toxicity.fit_chain(sample, CATEGORIES)


def test_predicts_every_category_for_held_out_documents(spark, docs):
    label_rows = [(n, *get_true_labels(n)) for n in range(400)]
    label_rows += [
        label_rows[0],
        (401, None, 0, None),
        (402, None, None, None),
        (None, 1, 1, 1),
    ]
    chain = fit_classifier_chain(spark, docs, label_rows)
    assert (chain.weights["toxic"][-2:] > 0).all()

    actual = collect_sorted_rows(toxicity.predict_toxicity(docs, chain))
    assert len(actual) == 602 + len(EDGE_CASE_TEXTS)
    predictions = {
        doc_id: tuple(int(p >= 0.5) for p in probabilities)
        for doc_id, *probabilities in actual
    }
    assert all(predictions[n] == get_true_labels(n) for n in range(400, 600))
    assert predictions[1000] == (1, 0, 1)
    assert {predictions[n] for n in predictions if n > 1000} == {(0, 0, 0)}


def test_downstream_models_train_only_on_out_of_fold_probabilities(
    spark, docs, monkeypatch
):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(features, is_own_cue, labels):
        fit_calls.append(
            (features, labels, original_fit_link(features, is_own_cue, labels))
        )
        return fit_calls[-1][2]

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    fit_classifier_chain(spark, docs, [(n, *get_true_labels(n)) for n in range(100)])
    second_model_features = fit_calls[5][0]
    upstream_probabilities = (
        second_model_features @ np.eye(second_model_features.shape[1])[-1]
    )
    assert sum(np.isnan(labels) for _, labels, _ in fit_calls[:4]).tolist() == [1] * 100
    for features, labels, weights in fit_calls[:4]:
        is_held_out = np.isnan(labels)
        assert upstream_probabilities[is_held_out] == pytest.approx(
            toxicity.sigmoid(features @ weights)[is_held_out]
        )


def test_chain_fitted_without_labels_predicts_non_toxic(spark, docs):
    chain = fit_classifier_chain(spark, docs, [])
    assert (
        max(
            max(row[1:])
            for row in collect_sorted_rows(toxicity.predict_toxicity(docs, chain))
        )
        < 0.05
    )
    assert (
        collect_sorted_rows(
            toxicity.predict_toxicity(create_documents_df(spark, {}), chain)
        )
        == []
    )


def test_seed_words_split_overall_label_into_categories(spark):
    rows = [(1, "Blorks!", 1), (2, "unblorked", 1), (3, "blork", 0), (4, "blork", None)]
    sample_df = create_df(spark, "doc_id long, text string, toxic int", rows)
    result_df = toxicity.with_seeded_categories(sample_df, seeds={"rude": ["blork"]})
    assert collect_sorted_rows(result_df, "doc_id", "rude") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, None),
    ]
