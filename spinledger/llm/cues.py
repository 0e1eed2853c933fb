"""Term selection and feature extraction for linear text classifiers.

A term (the ``cue`` column) is a whole word or its first few bytes. These prefixes act as stems, so
they match all inflections of a word.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, try_divide, when, zeroifnull

from spinledger.llm.logistic import Sparse
from spinledger.llm.words import (
    LOW_BYTE_MASKS,
    NOT_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    chunk_batches,
)
from spinledger.operators.picking import top_n_per_key

_STEM_LENGTHS = (3, 4, 5, 6)

# Minimum odds ratio and G statistic for a term to be selected for a label. About three terms in a
# million reach this G statistic by chance.
_LEAST_ODDS_RATIO, _LEAST_EVIDENCE = 2.0, 20.0

# Cap on the average number of one model's terms per text, which bounds the collected features.
_TERMS_PER_TEXT = 30


def select_terms(
    sample: DataFrame, labels: Sequence[str], num_folds: int, max_terms: int
) -> pd.DataFrame:
    """Select up to ``max_terms`` most predictive terms for each ``label`` and ``left_out`` fold.

    ``sample`` must have ``text``, ``fold`` and the binary label columns. ``left_out == num_folds``
    means no fold is held out. Counts are aggregated in Spark, and only the selected terms are
    collected to the driver.
    """

    def compute_densities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows, terms, lengths = _find_term_occurrences(chunk["text"])
            columns, unique_terms = pd.factorize(terms)
            counts = _build_count_matrix(rows, columns, (len(chunk), len(unique_terms)))
            result = chunk.select(["fold", *labels]).take(counts.rows)
            result = result.append_column("cue", pa.array(unique_terms[counts.columns]))
            yield result.append_column("x", pa.array(_term_density(counts, lengths)))

    stat_exprs = {"x": "x", "xx": "x * x"} | {
        label: f"x * nvl({label}, 0)" for label in labels
    }
    sums = [
        F.expr(f"sum(if(fold = {fold}, {expr}, 0)) AS {name}_{fold}")
        for name, expr in stat_exprs.items()
        for fold in range(num_folds)
    ]
    schema = f"{sample.select('fold', *labels).schema.toDDL()}, cue long, x double"
    term_stats = (
        sample.mapInArrow(compute_densities, schema)
        .groupBy("cue")
        .agg(count("*").alias("n"), *sums)
    )
    positive_counts = [zeroifnull(F.sum(label)).alias(label) for label in labels]
    fold_stats = (
        sample.groupBy("fold")
        .agg(count("*").alias("texts"), *positive_counts)
        .collect()
    )

    test_structs = []
    for held_out_fold in range(num_folds + 1):
        train_folds = [
            totals for totals in fold_stats if totals["fold"] != held_out_fold
        ]
        total_exprs = {
            name: " + ".join(["0D", *(f"{name}_{t['fold']}" for t in train_folds)])
            for name in stat_exprs
        }
        for label in labels:
            num_positive, num_texts = (
                sum(totals[name] for totals in train_folds) for name in (label, "texts")
            )
            odds = (
                _LEAST_ODDS_RATIO
                * (num_positive + 0.5)
                / (num_texts - num_positive + 0.5)
            )
            rate = odds / (1 + odds)
            test_structs.append(
                f"struct('{label}' AS label, {held_out_fold} AS left_out, {rate}D AS rate,"
                f" {total_exprs['x']} AS x, {total_exprs['xx']} AS xx, {total_exprs[label]} AS positive_x)"
            )
    # A term that occurs in only one text is indistinguishable from the other words in that text.
    candidates = term_stats.where("n > 1").selectExpr(
        "cue", "n", f"inline(array({', '.join(test_structs)}))"
    )
    significant = candidates.withColumn("g", _g_statistic()).where(
        col("g") >= _LEAST_EVIDENCE
    )
    top_terms = top_n_per_key(
        significant, ["label", "left_out"], [F.round("g", 6).desc(), "cue"], max_terms
    )
    selected = top_terms.toArrow().sort_by("rank").to_pandas()
    cumulative_doc_freq = selected.groupby(["label", "left_out"])["n"].cumsum()
    return selected[
        cumulative_doc_freq
        <= _TERMS_PER_TEXT * sum(totals["texts"] for totals in fold_stats)
    ]


def extract_term_features(texts: pa.Array, vocabulary: np.ndarray) -> Sparse:
    """Return term presence, term density, intercept and log length features for each text."""
    return _build_feature_matrix(*_count_terms(texts, vocabulary))


def collect_term_features(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[pd.DataFrame, Sparse]:
    """Collect a bounded sample to the driver, sorted by ``doc_id``.

    Returns the rows without ``text``, and their feature matrix; see ``extract_term_features``.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            counts, lengths = _count_terms(chunk["text"], vocabulary)
            offsets = np.searchsorted(counts.rows, np.arange(len(chunk) + 1))
            result = chunk.drop_columns("text").append_column(
                "length", pa.array(lengths)
            )
            result = result.append_column(
                "cues", to_list_array(counts.columns.astype(np.int32), offsets)
            )
            yield result.append_column(
                "uses", to_list_array(counts.values.astype(np.int32), offsets)
            )

    schema = f"{sample.drop('text').schema.toDDL()}, length long, cues array<int>, uses array<int>"
    collected = sample.mapInArrow(count_batch_terms, schema).toArrow().sort_by("doc_id")
    columns, frequencies = (
        collected[name].combine_chunks() for name in ("cues", "uses")
    )
    coo_arrays = (
        columns.value_parent_indices(),
        columns.flatten(),
        frequencies.flatten(),
    )
    counts = Sparse(
        *(values.to_numpy() for values in coo_arrays), (len(collected), len(vocabulary))
    )
    rows = collected.drop_columns(["cues", "uses"]).to_pandas()
    return rows, _build_feature_matrix(counts, rows["length"].to_numpy())


def _g_statistic() -> Column:
    """Return the G statistic for the positive-class share of density ``x`` exceeding ``rate``.

    Unlike correlation, it does not overrate terms that occur in only a few texts.
    """
    positive_share = try_divide("positive_x", "x")
    rate = col("rate")
    proportions = (positive_share, rate), (1 - positive_share, 1 - rate)
    divergence = sum(
        zeroifnull(observed * log(observed / expected))
        for observed, expected in proportions
    )
    effective_sample_size = try_divide(col("x") ** 2, "xx")
    return when(positive_share > rate, 2 * effective_sample_size * divergence)


def _find_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and term of every occurrence, and the word count of each text."""
    words = TokenizedTexts(texts, lower=True, alphabet=NOT_PUNCTUATION)
    rows, terms = [words.rows], [words.hashes]
    for stem_length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        rows.append(words.rows[word_indices])
        terms.append(words.heads[word_indices] & LOW_BYTE_MASKS[stem_length])
    return np.concatenate(rows), np.concatenate(terms).view(np.int64), words.counts


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> Sparse:
    flat_indices, counts = np.unique(rows * shape[1] + columns, return_counts=True)
    return Sparse(*np.divmod(flat_indices, max(shape[1], 1)), counts, shape)


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[Sparse, np.ndarray]:
    """Return the document-term count matrix for ``vocabulary`` and the word count of each text."""
    rows, terms, lengths = _find_term_occurrences(texts)
    columns = pd.Index(vocabulary).get_indexer(terms)
    return (
        _build_count_matrix(
            rows[columns >= 0], columns[columns >= 0], (len(texts), len(vocabulary))
        ),
        lengths,
    )


def _term_density(counts: Sparse, lengths: np.ndarray) -> np.ndarray:
    """Return the square root of the term frequency per 100 words, smoothed for very short texts."""
    return np.sqrt(100.0 * counts.values / (lengths[counts.rows] + 50))


def _build_feature_matrix(counts: Sparse, lengths: np.ndarray) -> Sparse:
    num_texts, num_terms = counts.shape
    return Sparse(
        np.tile(counts.rows, 2),
        np.concatenate([counts.columns, counts.columns + num_terms]),
        np.concatenate([np.ones(len(counts.rows)), _term_density(counts, lengths)]),
        (num_texts, 2 * num_terms),
    ).beside(np.ones(num_texts), np.log1p(lengths / 500))
