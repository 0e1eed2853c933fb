"""Tests for batch tokenization, hashing and the logistic regression shared by the classifiers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.logistic import Sparse, bounded_sample, fit_logistic, sigmoid
from spinledger.llm.words import TokenizedTexts, concat_ranges, text_slices
from tests.builders import collect_sorted_rows
from tests.llm.corpora import split_words

TEXT_STRATEGY = st.none() | st.text("aAb\0é\u00a0 \n\x0b\x1c", max_size=40)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=8)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY, st.booleans(), st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, lowercase, length):
    tokenized = TokenizedTexts(pa.array(["left out", *texts])[1:], lowercase)
    expected = [split_words(text, lowercase) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))

    ngrams = [
        tuple(tokens[n : n + length])
        for tokens in expected
        for n in range(len(tokens) - length + 1)
    ]
    starts = concat_ranges(
        tokenized.bounds[:-1], np.maximum(tokenized.counts - length + 1, 0)
    )
    hashes = tokenized.span_hashes(starts, length).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * n + "b" + "a" * (99 - n) for n in range(100)] + [
        "a" * 99,
        "a" * 100,
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes)) == len(variants)


def test_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["x" * 1000] * 50 + [None, "y" * 50_000, ""] * 3)
    slices = list(text_slices(texts, 10_000))
    assert [
        n for row_slice in slices for n in range(row_slice.start, row_slice.stop)
    ] == list(range(len(texts)))
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 10
    assert not list(text_slices(texts[:0]))


def test_logistic_regression_converges_on_dense_and_sparse_features():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(500, 6)) * (rng.random((500, 6)) < 0.3)
    labels = rng.random(500) < sigmoid(dense @ np.arange(-3.0, 3))
    sparse = Sparse(*np.nonzero(dense), dense[np.nonzero(dense)], dense.shape)
    for features in (dense, sparse):
        weights = fit_logistic(features, labels, 0.5)
        gradient = dense.T @ (sigmoid(dense @ weights) - labels) + 0.5 * weights
        assert np.abs(gradient).max() < 0.02


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(bounded_sample(spark.range(0, 5000, 1, n), ["id"], 40))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert bounded_sample(spark.range(30), ["id"], 40).count() == 30
