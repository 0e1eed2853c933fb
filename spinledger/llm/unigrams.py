"""A smoothed unigram model, used as the baseline for context-aware language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from spinledger.llm.frames import select_texts
from spinledger.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from spinledger.llm.words import TokenizedTexts

_END_TOKEN = 0


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``score`` per ``doc_id``.

    Tokens are the words, with A-Z lowercased, plus an end-of-text token. The model is trained on
    rows where ``is_training`` is true. Given N training tokens and a vocabulary of size V, a token
    seen c times has probability (c + smoothing) / (N + smoothing * (V + 1)) and is known if c > 0.

    A null or empty text has only the end-of-text token. Duplicate rows all count in training but
    produce one output row. With no training rows, every score is 0. Words are identified by 64-bit
    hashes.
    """
    texts = select_texts(docs, is_training.eqNullSafe(True).alias("training"))
    token_counts = count_keys(texts, _tokenize)
    count = col("count")
    total_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum(count)), count_if(count > 0)
    ).first()
    token_scores = token_counts.withColumns(
        {
            "score": log10(
                (count + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
            ),
            "n_known": (count > 0).cast("double"),
        }
    )
    return sum_over_keys(
        texts, _tokenize, token_scores, ["score", "n_known"], broadcast_keys
    ).select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        "score",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, lower=True)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))
