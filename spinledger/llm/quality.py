"""Rank documents by quality with a Bradley-Terry model and filter at a quantile cutoff.

A document's strength is a linear function of its text features, and it is preferred to another with
probability sigmoid(difference of strengths). The weights are fitted with logistic loss on the
feature differences of a bounded sample of pairs. The quantile is computed over all documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    isnotnull,
)

from spinledger.llm.frames import checkpoint_and_clean_shuffle, select_texts
from spinledger.llm.logistic import bounded_sample, fit_logistic, sigmoid
from spinledger.llm.style import WORD_BINS, extract_style_features
from spinledger.llm.words import to_list_array, chunk_batches, text_slices

MAX_TRAINING_ROWS = 20_000

# Strengths are quantized to this step and clipped to this range to keep their exact histogram small.
STRENGTH_STEP = 1 / 1024
MAX_STRENGTH = 64.0

_PAIRS_PER_DOC = 2
_RIDGE = 0.3
_CALIBRATION_RIDGE = 0.01


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model: feature weights and an offset that puts the decision boundary at 0."""

    weights: np.ndarray
    offset: float

    def strength(self, text: Column | str) -> Column:
        """Compute each full text's strength. Null texts and texts without words get the minimum."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            strengths = np.empty(len(texts))
            for row_slice in text_slices(texts):
                features = extract_style_features(texts[row_slice])
                has_words = features[:, 0] > 0
                strengths[row_slice] = np.where(
                    has_words, features @ self.weights, -np.inf
                )
            quantized = (
                np.round((strengths + self.offset) / STRENGTH_STEP) * STRENGTH_STEP
            )
            return pa.array(quantized.clip(-MAX_STRENGTH, MAX_STRENGTH))

        return arrow_udf(compute_strengths, "double")(text)


def fit_to_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` (``winner_id``, ``loser_id``) preference pairs.

    Duplicate and contradictory pairs are allowed. Pairs with a null or unknown id are dropped.
    Strengths are centred to mean 0 over the paired documents. Without pairs, the weights and the
    offset are all 0.
    """
    id_cols = ["winner_id", "loser_id"]
    pairs = checkpoint_and_clean_shuffle(
        bounded_sample(preferences.select(*id_cols).dropna(), id_cols, max_pairs)
    )
    doc_ids = pairs.select(explode(array(*id_cols)).alias("doc_id")).distinct()
    sample, features = _collect_features(docs, doc_ids)
    sorted_pairs = pairs.toArrow().sort_by([(name, "ascending") for name in id_cols])
    winners, losers = (
        sample.index.get_indexer(sorted_pairs[name].to_numpy()) for name in id_cols
    )
    is_valid_pair = (winners >= 0) & (losers >= 0)
    weights = _fit_bradley_terry(
        features, winners[is_valid_pair], losers[is_valid_pair]
    )
    return Ranker(weights, -float((features @ weights).sum()) / max(len(features), 1))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Ranker:
    """Fit a ranker on at most ``max_rows`` labelled ids, ranking ``label_col`` 1 above 0.

    Each sampled document is paired with a few from the other class. Strengths are then calibrated
    to the log odds of label 1. Null or non-binary labels, unknown ids and texts without words are
    dropped. If only one class is present, all texts are assigned to it. Without any labels, all
    texts are treated as good.
    """
    non_null_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = bounded_sample(
        non_null_labels.where(col("label").isin(0, 1)), ["doc_id"], max_rows
    )
    deduplicated_labels = sampled_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    sample, features = _collect_features(docs, deduplicated_labels)
    is_positive = sample["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return Ranker(
            np.zeros(features.shape[1]), MAX_STRENGTH / (2 if is_positive.all() else -2)
        )

    class_indices = (np.flatnonzero(is_positive), np.flatnonzero(~is_positive))
    rng = np.random.default_rng(0)
    n_pairs = _PAIRS_PER_DOC * max(map(len, class_indices))
    winners, losers = (
        rng.permutation(np.resize(indices, n_pairs)) for indices in class_indices
    )
    weights = _fit_bradley_terry(features, winners, losers)

    strengths = features @ weights
    midpoint = np.mean([strengths[indices].mean() for indices in class_indices])
    calibration_features = np.column_stack(
        [strengths - midpoint, np.ones(len(strengths))]
    )
    slope, intercept = fit_logistic(
        calibration_features, is_positive, _CALIBRATION_RIDGE
    )
    return Ranker(slope * weights, float(intercept - slope * midpoint))


def rank_documents(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``strength`` for each row of ``docs``.

    The cutoff is the ``reject_share`` quantile of all strengths, which defaults to the fraction of
    bad documents the ranker expects in this corpus. ``score`` is the probability of being preferred
    to a document exactly at the cutoff, and ``predicted`` is 1 if ``score >= 0.5``, else 0. Ties
    all fall on the side that is closer to the target fraction. Duplicate rows are all counted.
    """
    strengths = checkpoint_and_clean_shuffle(
        select_texts(docs).select("doc_id", ranker.strength("text").alias("strength"))
    )
    score = 1 / (1 + exp(_compute_cutoff(strengths, reject_share) - col("strength")))
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return strengths.select("doc_id", score.alias("score"), predicted, "strength")


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows of ``docs``, with all columns, that ``rank_documents`` predicts to be good.

    Texts are scored twice, once to find the cutoff and once to apply it, and are never shuffled.
    """
    valid_docs = docs.where(isnotnull("doc_id"))
    strength = ranker.strength("text")
    cutoff = _compute_cutoff(
        valid_docs.select(strength.alias("strength")), reject_share
    )
    return valid_docs.where(strength >= cutoff)


def _collect_features(
    docs: DataFrame, sample: DataFrame
) -> tuple[pd.DataFrame, np.ndarray]:
    """Collect a bounded sample's rows that have words, indexed by ``doc_id``, and their features."""
    n_features = extract_style_features(pa.array([""])).shape[1]

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            flat_features = (
                extract_style_features(chunk["text"]).astype(np.float32).ravel()
            )
            features = to_list_array(
                flat_features, n_features * np.arange(len(chunk) + 1)
            )
            yield chunk.drop_columns("text").append_column("features", features)

    sampled_docs = select_texts(docs).join(broadcast(sample), "doc_id")
    schema = f"{sampled_docs.drop('text').schema.toDDL()}, features array<float>"
    featurized = sampled_docs.mapInArrow(featurize, schema).where(
        col("features")[0] > 0
    )
    collected = featurized.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    features = (
        collected["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return collected.drop_columns("features").to_pandas().set_index(
        "doc_id"
    ), features.astype(float)


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit weights that maximise the regularised likelihood of winners being preferred to losers."""
    if not len(winners):
        return np.zeros(features.shape[1])
    # Leave the small word frequencies unscaled, so they need strong evidence to gain weight.
    scale = features.std(axis=0) + 0.01
    scale[-WORD_BINS:] = 1
    differences = features[winners]
    differences -= features[losers]
    differences /= scale
    return fit_logistic(differences, 1.0, _RIDGE) / scale


def _compute_cutoff(strengths: DataFrame, reject_share: float | None) -> float:
    """Return the midpoint between the strengths on either side of the quantile."""
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    values = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    n_to_reject = (
        counts @ sigmoid(-values)
        if reject_share is None
        else reject_share * counts.sum()
    )
    split_index = np.abs(np.append(0, np.cumsum(counts)) - n_to_reject).argmin()
    padded_values = np.concatenate(
        [[values.min(initial=0) - 1], values, [values.max(initial=0) + 1]]
    )
    return float(padded_values[split_index : split_index + 2].mean())
