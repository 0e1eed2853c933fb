"""Multi-label toxicity classification with a classifier chain (Read et al., 2009).

Each category has a logistic regression model over a text's term features (cues) and the
probabilities of all preceding categories. During training those probabilities are out-of-fold
predictions, with the text held out from both feature selection and fitting, so later models rely
on them only to the extent that they generalize to unseen texts.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, pmod, when, xxhash64

from spinledger.llm.cues import (
    select_terms,
    collect_term_features,
    extract_term_features,
)
from spinledger.llm.frames import checkpoint_and_clean_shuffle, select_texts
from spinledger.llm.logistic import Sparse, bounded_sample, fit_logistic, sigmoid
from spinledger.llm.words import chunk_batches

MAX_TRAINING_ROWS = 20_000

# English keywords that assign a toxic text to a category.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum trash vermin vile worthless".split(),
    "threat": "burn destroy hurt kill murder shoot stab strangle".split(),
}

_RIDGE, _SLIGHT_RIDGE = 1.0, 0.01


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the terms used by any model (``cues``) and the weights of each category.

    Categories are stored in prediction order. Each category's trailing weights apply to the
    probabilities of the preceding categories.
    """

    cues: np.ndarray
    weights: dict[str, np.ndarray]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        features = extract_term_features(texts, self.cues)
        predictions = []
        for weights in self.weights.values():
            predictions.append(sigmoid(features.beside(*predictions) @ weights))
        return predictions


def build_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents with their ``text`` and binary ``categories``.

    A null label means unknown, and rows with only null labels are dropped. Rows are deduplicated
    by id, and a label is positive if it is positive in any duplicate.
    """
    label_exprs = [
        (col(name).cast("int") > 0).cast("int").alias(name) for name in categories
    ]
    known_labels = labels.select("doc_id", *label_exprs).dropna(
        how="all", subset=list(categories)
    )
    sampled_labels = bounded_sample(
        known_labels.filter(isnotnull("doc_id")), ["doc_id"], max_rows
    )
    doc_labels = sampled_labels.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in categories]
    )
    return checkpoint_and_clean_shuffle(
        select_texts(docs)
        .join(broadcast(doc_labels), "doc_id")
        .dropDuplicates(["doc_id"])
    )


def with_seeded_categories(
    sample: DataFrame,
    label_col: str = "toxic",
    seeds: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Split ``label_col`` into categories, labelling toxic texts by the seed words they contain."""

    def build_category_label(words: Sequence[str]) -> Column:
        has_seed = col("text").rlike(rf"(?i)\b({'|'.join(map(re.escape, words))})s?\b")
        return when(col(label_col) > 0, has_seed.cast("int")).otherwise(col(label_col))

    return sample.withColumns(
        {name: build_category_label(words) for name, words in seeds.items()}
    )


def fit_chain(
    sample: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_terms: int = 2048,
) -> ClassifierChain:
    """Fit one model per category, in the given order, on a sample from ``build_training_sample``.

    Each model uses the ``max_terms`` terms most associated with its category. Identical texts share
    a fold. A category with no positive examples gets a probability near 0 for every text.
    """
    label_cols = {name: f"label_{index}" for index, name in enumerate(categories)}
    label_exprs = [
        col(name).cast("double").alias(label_col)
        for name, label_col in label_cols.items()
    ]
    fold_expr = pmod(xxhash64("text"), lit(n_folds)).alias("fold")
    training_df = checkpoint_and_clean_shuffle(
        sample.select("doc_id", "text", fold_expr, *label_exprs)
    )
    selected_terms = select_terms(
        training_df, list(label_cols.values()), n_folds, max_terms
    )
    terms = np.unique(selected_terms["cue"].to_numpy())
    rows, features = collect_term_features(training_df, terms)
    fold_ids = rows["fold"].to_numpy()

    def fit_fold(inputs: Sparse, label_col: str, held_out_fold: int) -> np.ndarray:
        model_terms = selected_terms["cue"][
            (selected_terms["label"] == label_col)
            & (selected_terms["left_out"] == held_out_fold)
        ]
        outcomes = np.where(
            fold_ids == held_out_fold, np.nan, rows[label_col].to_numpy()
        )
        return _fit_link(inputs, np.isin(terms, model_terms), outcomes)

    weights, previous_predictions = {}, []
    for name, label_col in label_cols.items():
        inputs, oof_predictions = features.beside(*previous_predictions), np.zeros(
            len(rows)
        )
        for held_out_fold in range(n_folds):
            predictions = sigmoid(inputs @ fit_fold(inputs, label_col, held_out_fold))
            oof_predictions[fold_ids == held_out_fold] = predictions[
                fold_ids == held_out_fold
            ]
        weights[name] = fit_fold(inputs, label_col, held_out_fold=n_folds)
        previous_predictions.append(oof_predictions)
    return ClassifierChain(terms, weights)


def predict_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and per-category probabilities for each row, based on its full text.

    A null or empty text has no matching terms and is scored as non-toxic.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            columns = [chunk["doc_id"], *chain.probabilities(chunk["text"])]
            yield pa.record_batch(columns, names=["doc_id", *chain.weights])

    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in chain.weights)])
    return select_texts(docs).mapInArrow(predict, schema)


def _fit_link(
    inputs: Sparse, is_own_cue: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Fit one category's weights using its selected terms, ignoring rows with a NaN outcome."""
    is_labelled = ~np.isnan(outcomes)
    columns = np.arange(inputs.shape[1])
    intercept_index = 2 * len(is_own_cue)
    if not outcomes[is_labelled].any():
        return np.where(
            columns == intercept_index, -np.log(is_labelled.sum() + 100.0), 0
        )
    feature_mask = columns >= intercept_index
    feature_mask[:intercept_index] = np.tile(is_own_cue, 2)
    ridge = np.where(columns == intercept_index, _SLIGHT_RIDGE, _RIDGE)
    return fit_logistic(
        inputs.only(feature_mask), np.nan_to_num(outcomes), ridge, is_labelled
    )
