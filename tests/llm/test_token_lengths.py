"""Tests for token counts and length histogram statistics against directly computed values."""

import math
import os
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spinledger.llm.encoders import token_count
from spinledger.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
    add_conflicting_columns,
)

LENGTHS = (
    [0] * 3 + [7] * 40 + [255, 256, 257, 10**7] + Random(0).choices(range(3000), k=53)
)


def get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def histogram(spark):
    df = create_df(spark, "n long", zip([None, *LENGTHS[1:]]))
    return length_histogram(add_conflicting_columns(df), col("n"))


def at_limit(limit: int) -> tuple:
    retained_tokens = sum(min(length, limit) for length in LENGTHS)
    return (
        limit,
        sum(length > limit for length in LENGTHS),
        retained_tokens,
        sum(LENGTHS) - retained_tokens,
    )


def test_suffix_sums_match_truncated_totals_at_every_length(histogram):
    actual = collect_sorted_rows(
        histogram, "length", "docs_longer", "truncated_tokens", "lost_tokens"
    )
    assert actual == list(map(at_limit, sorted(set(LENGTHS))))
    assert collect_sorted_rows(histogram, "length", "n_docs", "quantile", "total_docs")[
        0
    ] == (0, 3, 0.03, 100)


def test_truncated_totals_for_limits_between_and_beyond_observed_lengths(histogram):
    limits = [0, 1, 7, 512, 2048, 10**9]
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == list(
        map(at_limit, limits)
    )


def test_quantiles_are_exact(histogram):
    quantiles = [0, 0.03, 0.07, 0.55, 0.99, 1]
    ranks = [
        max(math.ceil(Fraction(str(quantile)) * len(LENGTHS)), 1)
        for quantile in quantiles
    ]
    expected = [
        (quantile, sorted(LENGTHS)[rank - 1])
        for quantile, rank in zip(quantiles, ranks)
    ]
    assert collect_sorted_rows(length_quantiles(histogram, quantiles)) == expected


def test_empty_input_returns_empty_histogram(spark):
    assert (
        collect_sorted_rows(
            length_histogram(create_documents_df(spark, {}), F.length("text"))
        )
        == []
    )


def test_all_vocabulary_formats_count_tokens_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>  42,\n\n ok ",
        generate_text(Random(0), 5000),
    ]
    texts.append(" " * 1_100_000 + "a")
    hf_tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    expected = [
        (
            n,
            *[len(hf_tokenizer.encode(text or ""))] * 2,
            len(sp_tokenizer.encode(text or "")),
        )
        for n, text in enumerate(texts)
    ]
    filenames = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
    count_columns = [
        token_count(spark, "text", get_vocabulary_path(filename))
        for filename in filenames
    ]
    result_df = (
        create_documents_df(spark, dict(enumerate(texts)))
        .select("doc_id", *count_columns)
        .toDF(*"nabc")
    )
    assert collect_sorted_rows(result_df) == expected


def test_unsupported_vocabulary_format_raises_value_error(spark):
    with pytest.raises(ValueError, match="tiktoken"):
        token_count(spark, "text", "words.txt")
