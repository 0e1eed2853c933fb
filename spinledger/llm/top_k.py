"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Vectors and queries are partitioned into blocks of bounded size. Each task searches one vector block
for one query block, and only its top k results per query are shuffled for the final merge.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from spinledger.llm.frames import checkpoint_and_clean_shuffle
from spinledger.llm.words import concat_ranges
from spinledger.operators.picking import top_n_per_key

BLOCK_ROWS = 8192
_QUERY_BATCH_SIZE = 64
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top-k inner products.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query
    with fewer than ``k`` candidates returns all of them. With ``exclude_self``, a query never
    matches the vector with the same id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded, and scores are clamped to
    the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = checkpoint_and_clean_shuffle(_clean_vectors(queries))
    vectors = checkpoint_and_clean_shuffle(_clean_vectors(vectors))
    block_counts = {
        "query_block": queries.count() // block_rows + 1,
        "vector_block": vectors.count() // block_rows + 1,
    }

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col, pmod(F.hash("vec_id"), lit(block_counts[block_col]))
        )
        replicated = bucketed.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
        )
        return replicated.groupBy(*block_counts)

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, vector_block, k, exclude_self)

    candidates = (
        group_by_tile(queries, "query_block", "vector_block")
        .cogroup(group_by_tile(vectors, "vector_block", "query_block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_matches = top_n_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    is_valid = isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    return typed.filter(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))


class SortedLists:
    """Per-dimension lists of rows, sorted by descending absolute value in that dimension.

    No unread entry in a list exceeds the next entry in magnitude. This gives lower and upper bounds
    on every row's score without random access, regardless of the signs in the query.
    """

    def __init__(self, values: np.ndarray):
        self.rows = np.argsort(-np.abs(values), axis=0, kind="stable")
        self.entries = np.take_along_axis(values, self.rows, axis=0)

    def top_k(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield query indices, their top-k rows and the current scan depth as queries finish.

        All lists are scanned in lockstep, reading half of the remaining entries per iteration. A
        query finishes once no row outside its top k has an upper bound that reaches its k-th best
        lower bound. ``excluded_rows`` holds one row index to skip per query, or -1 for none.
        """
        n_rows, n_dims = self.entries.shape
        seen_values = np.zeros_like(self.entries)
        unread_mask = np.ones_like(self.entries)
        active_queries = np.arange(len(queries))
        candidates = np.arange(n_rows)
        depth = 0
        while active_queries.size and candidates.size:
            scan_range = slice(depth, depth := (depth + n_rows + 1) // 2)
            seen_values[self.rows[scan_range], np.arange(n_dims)] = self.entries[
                scan_range
            ]
            unread_mask[self.rows[scan_range], np.arange(n_dims)] = 0
            frontier = np.abs(self.entries[depth]) if depth < n_rows else 0

            # Scale the scores so that subtracting the row index only affects ties.
            weights = queries[active_queries] * n_rows
            is_allowed = candidates != excluded_rows[active_queries, None]
            partial_scores = np.where(
                is_allowed, weights @ seen_values[candidates].T - candidates, -np.inf
            )
            error_bounds = (np.abs(weights) * frontier) @ unread_mask[candidates].T
            kth = -min(k, candidates.size)
            threshold = np.partition(partial_scores - error_bounds, kth, axis=1)[
                :, [kth]
            ]
            is_candidate = is_allowed & (partial_scores + error_bounds >= threshold)

            is_done = is_candidate.sum(axis=1) <= k
            query_indices, candidate_indices = np.nonzero(is_candidate[is_done])
            yield active_queries[is_done][query_indices], candidates[
                candidate_indices
            ], depth
            active_queries = active_queries[~is_done]
            candidates = candidates[is_candidate[~is_done].any(axis=0)]


def _search_tile(
    query_block: pa.Table, vector_block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    (query_ids, queries), (vec_ids, vectors) = _to_matrix(query_block), _to_matrix(
        vector_block
    )
    n_dims = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :n_dims], vectors[:, :n_dims]
    # Doubles are fast and exact up to 2**53. Fall back to Python integers for larger values.
    max_magnitudes = [
        np.abs(matrix.astype(float)).max(initial=1) for matrix in (queries, vectors)
    ]
    dtype = (
        float if math.prod(max_magnitudes) * n_dims * len(vectors) < 2**52 else object
    )
    queries, vectors = queries.astype(dtype), vectors.astype(dtype)

    has_excluded_row = np.isin(query_ids, vec_ids) & exclude_self
    excluded_rows = np.where(has_excluded_row, np.searchsorted(vec_ids, query_ids), -1)
    sorted_lists = SortedLists(vectors)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for query_indices, rows, _ in sorted_lists.top_k(
            queries[batch], k, excluded_rows[batch]
        ):
            scores = (
                (queries[batch][query_indices] * vectors[rows])
                .sum(axis=1)
                .clip(_INT64_INFO.min, _INT64_INFO.max)
            )
            results.append(
                np.stack(
                    [
                        query_ids[batch][query_indices],
                        vec_ids[rows],
                        scores.astype(np.int64),
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as rows of a zero-padded matrix."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    matrix = np.zeros((len(table), lengths.max(initial=0)), np.int64)
    matrix[np.repeat(np.arange(len(table)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return table["vec_id"].to_numpy(), matrix
