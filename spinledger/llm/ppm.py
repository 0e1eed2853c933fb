"""Prediction by partial matching (PPM): a byte-level language model with escapes and exclusion.

The model is a trie of byte contexts, stored as a table with one row per context and next symbol.
Each symbol is predicted from its longest context. If it is unseen there, the model escapes to the
context one byte shorter and excludes the symbols seen in the longer one. Escape probabilities use
method C (Moffat, 1990): a context's escape count is its number of distinct observed symbols.

The trie is trained before scoring, so a symbol's code length depends only on the n-gram ending in
that symbol. It is computed once per distinct n-gram by joining trie levels. An n-gram is packed
into an integer whose highest byte is the symbol and whose lowest is the oldest context byte.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    log10,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from spinledger.llm.frames import checkpoint_and_clean_shuffle, select_texts
from spinledger.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from spinledger.llm.words import LOW_BYTE_MASKS, TokenizedTexts, counts_to_offsets
from spinledger.operators.joins import skew_join

MAX_ORDER = 6
ALPHABET = 256

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = 0xFF

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)


def ppm_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_symbols``, the log10 probability ``score`` and ``bits_per_symbol`` per ``doc_id``.

    The model is trained on contexts of up to ``order`` bytes from rows where ``is_training`` is
    true. Each text is encoded as its words, with A-Z lower-cased and a space after each, followed
    by an end symbol. This makes its score comparable to that of a word-level model.

    A null or empty text consists of only the end symbol. Duplicate rows all count in training but
    produce one output row. Without training rows, every symbol costs eight bits.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    texts = select_texts(docs, is_training.eqNullSafe(True).alias("training"))
    extract_keys = partial(_extract_ngrams, order=order)
    ngram_scores = checkpoint_and_clean_shuffle(
        score_ngrams(count_keys(texts, extract_keys), order)
    )
    bits = -col("score") / math.log10(2)
    return sum_over_keys(
        texts, extract_keys, ngram_scores, ["score"], broadcast_keys
    ).select(
        "doc_id",
        col("n_keys").alias("n_symbols"),
        "score",
        (bits / col("n_keys")).alias("bits_per_symbol"),
    )


def score_ngrams(ngrams: DataFrame, order: int) -> DataFrame:
    """Return ``key``, ``uses`` and log10 probability ``score`` given n-grams' training ``count``."""
    trie = checkpoint_and_clean_shuffle(_build_trie(ngrams, order))
    count, total, n_distinct = map(col, ("count", "total", "kinds"))
    symbol_or_escape_prob = when(count > 0, count).otherwise(n_distinct) / (
        total + n_distinct
    )
    longest_context_probs = trie.filter(col("depth") == order).select(
        col("node").alias("key"),
        "uses",
        when(n_distinct > 0, symbol_or_escape_prob).alias("share"),
    )
    unseen = _explode_context_depths(ngrams.filter(count == 0).select("key"), order)
    backoff_probs = skew_join(
        unseen, _compute_backoff_probabilities(trie), ["depth", "node"], "inner"
    )
    return (
        longest_context_probs.unionByName(backoff_probs, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.sum("uses").alias("uses"),
            zeroifnull(F.sum(log10("share"))).alias("score"),
        )
    )


def _explode_context_depths(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one ``node`` per ``depth``, truncating its context to that length."""
    exploded = ngrams.withColumn("depth", explode(sequence(lit(0), lit(order))))
    return exploded.withColumn("node", expr(f"shiftright(key, 8 * ({order} - depth))"))


def _over_context(aggregate: Column) -> Column:
    """Apply ``aggregate`` over a window of the symbols (at most 256) that share a context."""
    return aggregate.over(Window.partitionBy("depth", "context"))


def _build_trie(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each node's ``count`` and its context's ``total`` and distinct symbols (``kinds``)."""
    sums = [F.sum(name).alias(name) for name in ("count", "uses")]
    nodes = _explode_context_depths(ngrams, order).groupBy("depth", "node").agg(*sums)
    nodes = nodes.withColumn("context", expr("node % shiftleft(1L, 8 * depth)"))
    total = F.sum("count")
    n_distinct = count_if(col("count") > 0)
    return nodes.withColumns(
        {"total": _over_context(total), "kinds": _over_context(n_distinct)}
    )


def _compute_backoff_probabilities(trie: DataFrame) -> DataFrame:
    """Compute each unseen symbol's backoff probability (``share``) in the next shorter context.

    This is the symbol's probability if it was seen there, and the escape probability otherwise. It
    is null if the shorter context has no symbols left after exclusion and is skipped at no cost.
    A symbol seen in one context is also seen in all shorter ones, so only the symbols of the
    context being escaped from need to be excluded.
    """
    lower_order = trie.select(
        (col("depth") + 1).alias("depth"),
        col("node").alias("suffix"),
        struct("count", "total", "kinds").alias("shorter"),
    )
    joined = trie.withColumn("suffix", shiftright("node", 8)).join(
        lower_order, ["depth", "suffix"], "left"
    )
    excluded_count = _over_context(
        F.sum(when(col("count") > 0, col("shorter.count")).otherwise(0))
    )
    escape_count = col("shorter.kinds") - col("kinds")
    weight = when(col("shorter.count") > 0, col("shorter.count")).otherwise(
        escape_count
    )
    probability = when(col("depth") == 0, 1 / (ALPHABET - col("kinds"))).when(
        escape_count > 0,
        weight / (col("shorter.total") - col("excluded") + escape_count),
    )
    unseen = joined.withColumn("excluded", excluded_count).filter(col("count") == 0)
    return unseen.select("depth", "node", probability.alias("share"))


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol, and the per-text offsets."""
    words = TokenizedTexts(texts, lower=True)
    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    byte_offsets = counts_to_offsets(words.lengths + 1)[words.bounds]
    symbols = np.insert(words.data[keep_mask], byte_offsets[1:], BOUNDARY)
    offsets = byte_offsets + np.arange(len(byte_offsets))

    padded = bytes(order) + symbols.tobytes().translate(_WHITESPACE_TO_SPACE) + bytes(8)
    ngrams = (
        np.ndarray(len(symbols), "<u8", padded, strides=1) & LOW_BYTE_MASKS[order + 1]
    )
    for position in range(order):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] |= LOW_BYTE_MASKS[order - position]
    return ngrams.view(np.int64), offsets
