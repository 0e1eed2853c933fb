"""Tests for Bradley-Terry ranking on held-out documents. All spam texts are synthetic."""

from random import Random

import numpy as np
import pytest

from spinledger.llm import quality
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam_text(rng: Random, spam_fraction: float) -> str:
    words = generate_text(rng, 200).split()
    return " ".join(
        "BUY!!" if n < spam_fraction * len(words) else word
        for n, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Return 100 documents whose spam fraction increases with the document ID."""
    rng = Random(0)
    return create_documents_df(
        spark, {n: generate_spam_text(rng, n / 125) for n in range(100)}
    )


def test_ranker_fitted_to_preferences_orders_held_out_documents(spark, graded):
    rng = Random(1)
    pairs = [tuple(sorted(rng.sample(range(0, 100, 2), 2))) for _ in range(400)]
    pairs += [pair[::-1] for pair in pairs[:20]] + [(None, 2), (4, 999), (6, 6)]
    preferences_df = create_df(spark, "winner_id long, loser_id long", pairs)
    ranker = quality.fit_to_preferences(graded, preferences_df, max_pairs=300)

    ranked_df = quality.rank_documents(graded, ranker, reject_share=0.3)
    ids, scores, predicted = map(
        np.array, zip(*collect_sorted_rows(ranked_df, "doc_id", "score", "predicted"))
    )
    assert np.corrcoef(ids[1::2], scores[1::2].argsort().argsort())[0, 1] < -0.97
    assert predicted.sum() == 70 and (predicted == (scores >= 0.5)).all()

    filtered_df = quality.drop_low_quality(graded, ranker, reject_share=0.3)
    assert filtered_df.columns == graded.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == list(zip(ids[predicted == 1]))


def test_ranker_fitted_to_labels_classifies_held_out_and_edge_case_documents(spark):
    rng = Random(2)
    texts = {n: generate_spam_text(rng, 0.7 * (n % 5 == 0)) for n in range(200)}
    texts |= dict(enumerate([generate_text(rng, 20_000), *EDGE_CASE_TEXTS], 201))
    docs = create_documents_df(spark, texts, (199, texts[199]), (None, "no id"))
    training_labels = [(n, int(n % 5 > 0)) for n in range(100)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            *training_labels,
            training_labels[0],
            (None, 0),
            (101, None),
            (202, 1),
            (999, 0),
        ],
    )

    actual = collect_sorted_rows(
        quality.rank_documents(docs, quality.fit_to_labels(docs, labels_df))
    )
    assert [row[0] for row in actual] == sorted([199, *texts])
    assert all(0 <= score <= 1 for _, score, *_ in actual)
    predicted = {doc_id: label for doc_id, _, label, _ in actual}
    assert all(predicted[n] == (n % 5 > 0) for n in range(100, 200))
    assert [predicted[n] for n in (201, 202, 203, 204)] == [1, 0, 0, 0]


@pytest.mark.parametrize("rows, predicted", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_predictions_are_constant_when_a_class_is_missing(
    spark, graded, rows, predicted
):
    ranker = quality.fit_to_labels(graded, create_df(spark, LABELS_SCHEMA, rows))
    assert set(
        collect_sorted_rows(quality.rank_documents(graded, ranker), "predicted")
    ) == {(predicted,)}
