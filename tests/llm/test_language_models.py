"""Tests for PPM and unigram scores against reference implementations."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from spinledger.llm.ppm import score_ngrams, ppm_scores
from spinledger.llm.unigrams import unigram_scores
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
    split_words,
)


@pytest.fixture(scope="module")
def texts():
    """Return texts by document ID. IDs of 100 and above are held out."""
    rng = Random(0)
    training = [generate_text(rng, 60) for _ in range(12)] + EDGE_CASE_TEXTS[:4]
    held_out = [
        generate_text(rng, 60),
        "Zzq! qqz ba?",
        training[0].upper(),
        *EDGE_CASE_TEXTS,
    ]
    return dict(enumerate(training)) | dict(enumerate(held_out, 100))


def get_context_symbol_pairs(text: str | None, order: int):
    encoded = "".join(f"{word} " for word in split_words(text, lower=True)).encode()
    padded = b"\xff" * order + encoded + b"\xff"
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


def compute_symbol_probability(trie: dict, context: bytes, symbol: int) -> float:
    escape_probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {s: n for s, n in trie[context[start:]].items() if s not in excluded}
        total = sum(counts.values()) + len(counts)
        if symbol in counts:
            return escape_probability * counts[symbol] / total
        escape_probability *= len(counts) / total if counts else 1
        excluded.update(counts)
    return escape_probability / (256 - len(excluded))


@pytest.mark.parametrize("order, broadcast_keys", [(0, 1000), (4, 50)])
def test_ppm_scores_match_trie_reference(spark, texts, order, broadcast_keys):
    trie = defaultdict(Counter)
    for text in [texts[0], *(text for doc_id, text in texts.items() if doc_id < 100)]:
        for context, symbol in get_context_symbol_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1

    docs = create_documents_df(spark, texts, (0, texts[0]), (None, "no id"))
    actual = collect_sorted_rows(
        ppm_scores(docs, col("doc_id") < 100, order, broadcast_keys)
    )
    assert [row[0] for row in actual] == list(texts)
    for doc_id, num_symbols, score, _ in actual:
        pair_counts = Counter(get_context_symbol_pairs(texts[doc_id], order))
        expected = sum(
            n * math.log10(compute_symbol_probability(trie, *pair))
            for pair, n in pair_counts.items()
        )
        assert (num_symbols, score) == (pair_counts.total(), pytest.approx(expected))
    bits_per_symbol = {row[0]: row[3] for row in actual}
    assert bits_per_symbol[100] < bits_per_symbol[101]


def test_symbol_probabilities_sum_to_one_for_each_context(spark):
    ngram_counts = Counter(zip(b"abracadabra", b"bracadabra", b"racadabra"))
    contexts = b"ab", b"da", b"xa", b"xx"
    query_ngrams = [(*context, symbol) for context in contexts for symbol in range(256)]
    rows = [
        (int.from_bytes(ngram, "little"), 1, ngram_counts[ngram])
        for ngram in {*ngram_counts, *query_ngrams}
    ]
    scores_df = score_ngrams(
        create_df(spark, "key long, uses long, count long", rows), 2
    )
    totals_df = scores_df.groupBy(col("key") % 65536).agg(
        count("*"), F.sum(10 ** col("score"))
    )
    assert [
        total for _, n, total in collect_sorted_rows(totals_df) if n == 256
    ] == pytest.approx([1] * 4)


def test_unigram_scores_match_reference_for_broadcast_and_joined_words(spark, texts):
    tokens = {
        doc_id: [*split_words(text, lower=True), " "] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in [0, *texts] if doc_id < 100 for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    docs = create_documents_df(spark, texts, (0, texts[0]))
    actual = collect_sorted_rows(
        unigram_scores(docs, when(col("doc_id") < 100, True), broadcast_keys=20)
    )
    assert [row[0] for row in actual] == list(texts)
    for doc_id, *token_stats, score in actual:
        doc_tokens = tokens[doc_id]
        assert token_stats == [
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        ]
        assert score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in doc_tokens)
        )


@pytest.mark.parametrize("texts", [{}, {1: "a b"}])
def test_models_without_training_rows(spark, texts):
    docs = create_documents_df(spark, texts)
    is_training = lit(False)
    assert collect_sorted_rows(unigram_scores(docs, is_training)) == [
        (1, 3, 0, 0, 0.0)
    ] * len(texts)
    assert collect_sorted_rows(ppm_scores(docs, is_training), "bits_per_symbol") == [
        (pytest.approx(8),)
    ] * len(texts)
