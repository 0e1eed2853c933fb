"""Tests for no-random-access (NRA) top-k search against a brute-force reference."""

from math import inf, nan
from random import Random

import numpy as np
import pytest

from spinledger.llm.top_k import SortedLists, exact_top_k, quantize
from tests.builders import collect_sorted_rows
from tests.llm.corpora import create_df, add_conflicting_columns


def create_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_top_k(
    queries: dict, candidates: dict, k: int, skip_own_id: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id or not skip_own_id
        ]
        top_ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_ranked
        ]
    return results


@pytest.mark.parametrize("largest, block_rows", [(2, 16), (100, 1000), (2**29, 50)])
def test_results_match_brute_force_with_ties_and_edge_case_vectors(
    spark, largest, block_rows
):
    rng = Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(6)] for _ in range(150)]
    candidates = dict(
        enumerate([*vectors, *[vectors[0]] * 70, [0] * 6, [], [1, 1], [1] * 9], -20)
    )
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 4 == 0
    }
    invalid_rows = [(None, vectors[1]), (900, None), (904, [largest, None])]
    query_rows, candidate_rows = (
        [*side.items(), *side.items(), *invalid_rows] for side in (queries, candidates)
    )
    result_df = exact_top_k(
        create_vectors_df(spark, query_rows),
        create_vectors_df(spark, candidate_rows),
        5,
        block_rows=block_rows,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, candidates, 5)


@pytest.mark.parametrize(
    "size, skip_own_id", [(0, True), (1, True), (3, True), (3, False)]
)
def test_returns_all_candidates_when_fewer_than_k(spark, size, skip_own_id):
    candidates = {n: [n, -1] for n in range(size)}
    vectors_df = create_vectors_df(spark, candidates.items())
    result_df = exact_top_k(vectors_df, vectors_df, 5, skip_own_id, block_rows=1)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        candidates, candidates, 5, skip_own_id
    )


def test_duplicate_ids_resolve_to_min_vector_regardless_of_row_order(spark):
    rows = [(1, [9, 0]), (1, [2, 5]), (2, [1, 1]), (2, [3, 0]), (3, [0, 4])]
    min_vectors = {1: [2, 5], 2: [1, 1], 3: [0, 4]}
    vectors_df = create_vectors_df(spark, rows)
    result_df = exact_top_k(create_vectors_df(spark, rows[::-1]), vectors_df, 2)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        min_vectors, min_vectors, 2
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    result_df = exact_top_k(vectors_df.filter("vec_id = 1"), vectors_df, 2)
    assert collect_sorted_rows(result_df) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]


def test_scan_stops_early_when_no_other_candidate_can_reach_top_k():
    values = np.random.default_rng(0).integers(-3, 4, (1000, 4)).astype(float)
    values[[7, 500]] = [[90, 90, -90, 0], [80, 80, -80, 0]]
    steps = list(
        SortedLists(values).top_k(np.array([[1.0, 1, -1, 1]]), 2, np.array([-1]))
    )
    assert [(row_indices.tolist(), depth) for _, row_indices, depth in steps] == [
        ([7, 500], 500)
    ]


def test_only_finite_vectors_are_quantised(spark):
    embeddings = [[0.5, -0.001], [], [0.5, None], [nan], [inf], [-inf], None]
    df = create_df(spark, "n long, embedding array<float>", enumerate(embeddings))
    actual = collect_sorted_rows(
        df.select("n", quantize("embedding", 256).alias("vector"))
    )
    assert [vector for _, vector in actual] == [[128, -1], [], *[None] * 5]
