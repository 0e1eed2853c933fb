"""Tests for near-duplicate clustering against brute force, and for the BayesLSH error bounds."""

import math
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spinledger.llm import near_duplicates
from spinledger.llm.bayes_lsh import (
    HASHES_PER_BATCH,
    BayesLsh,
    posterior_tail_probability,
    hash_shingles,
)
from spinledger.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from spinledger.session import setting
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.test_plan_shapes import get_query_plan


def brute_force_near_duplicates(texts: dict, threshold: str) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc: low if label == high else label for doc, label in component.items()
            }
    return [
        (doc, len(shingles[doc]), component[doc], component[doc] == doc)
        for doc in sorted(texts)
    ]


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def test_clusters_match_brute_force_with_small_blocks(spark):
    rng = Random(0)
    base_text = generate_text(rng, 200)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(120)),
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
        *(
            long_text,
            apply_random_edits(rng, long_text, 100),
            base_text.upper().replace(" ", "\t\n"),
        ),
        # Threshold boundary: the first pair shares exactly 85 of 100 shingles, the second 84.
        *(
            make_numbered_words("a", 104),
            make_numbered_words("a", 89),
            make_numbered_words("b", 104),
            make_numbered_words("b", 88),
        ),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_id = max(texts)
    docs = create_documents_df(
        spark, texts, (duplicate_id, texts[duplicate_id]), (None, base_text)
    )
    expected = brute_force_near_duplicates(texts, "0.85")
    assert collect_sorted_rows(cluster_near_duplicates(docs, 0.85, block_docs=16)) == [
        *expected,
        expected[-1],
    ]


def test_large_cluster_is_split_and_verified_at_linear_cost(spark, monkeypatch):
    rng = Random(1)
    tile_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(assignments_df, *args):
        tile_sizes.extend(
            count
            for _, count in collect_sorted_rows(assignments_df.groupBy("tile").count())
        )
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    base_text = generate_text(rng, 200)
    texts = {n: apply_random_edits(rng, base_text, 1) for n in range(1500)}
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), block_docs=50
    )
    assert set(collect_sorted_rows(clusters_df, "component_id")) == {(0,)}
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 1.1 * len(texts)


def test_heavily_duplicated_row_is_verified_once_and_deduplicated(spark, monkeypatch):
    rng = Random(3)
    verified_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(assignments_df, texts_df, lsh):
        verified_counts.append(assignments_df.join(texts_df, "doc_id").count())
        return original_verify(assignments_df, texts_df, lsh)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    base_text = generate_text(rng, 200)
    texts = {
        1: base_text,
        2: apply_random_edits(rng, base_text, 1),
        3: generate_text(rng, 200),
    }
    docs = create_documents_df(spark, texts, *[(1, base_text)] * 600)
    deduplicated_df = drop_near_duplicates(docs)
    assert verified_counts == [2]

    # Even with too many IDs to broadcast, rows are deduplicated before the join.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_query_plan(deduplicated_df)
    assert plan.index("LeftAnti") < plan.index("partial_first")
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, base_text),
        (3, texts[3]),
    ]


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**25 * (1 - similarity) ** 7
    tail = density[similarity >= 0.85].sum() / density.sum()
    assert posterior_tail_probability(0.85, 32)[25] == pytest.approx(tail, rel=1e-4)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99])
@pytest.mark.parametrize("risk", [1e-2, 1e-6])
def test_false_negative_rate_at_threshold_is_within_configured_risk(threshold, risk):
    lsh = BayesLsh(threshold, 5, risk)
    false_negative_bound = (1 - threshold**lsh.band_width) ** lsh.bands
    for batch, min_matches in enumerate(lsh.least_matches, 1):
        n = batch * HASHES_PER_BATCH
        false_negative_bound += sum(
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(min_matches)
        )
    assert false_negative_bound <= risk


def test_signatures_prune_dissimilar_candidates_and_keep_similar_ones():
    rng, lsh = Random(2), BayesLsh(0.85, 5, 1e-6)
    base_text = generate_text(rng, 400)
    texts = [
        base_text,
        *(
            apply_random_edits(rng, base_text, num_edits)
            for num_edits in [6] * 100 + [40] * 100
        ),
    ]
    shingles, offsets = hash_shingles(pa.array(texts), 5)
    remaining_candidates = lsh.survivors(
        lsh.signatures(shingles, offsets[:-1]), 0, np.arange(1, 201)
    )
    assert sorted(remaining_candidates) == list(range(1, 101))


def test_invalid_threshold_raises_value_error():
    with pytest.raises(ValueError):
        BayesLsh(0, 5, 0.01)
