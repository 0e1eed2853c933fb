"""Tests comparing sketches, similarity searches and random walks with brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, expr

from spinledger.plans import flow, sketches
from spinledger.plans.sound import build_feature_vectors
from spinledger.queries import charts, discovery
from spinledger.schemas import CONTINUOUS_FEATURES
from tests.awkward import generate_edge_case_tables
from tests.builders import history, make_play, collect_sorted_rows


@pytest.fixture(scope="module")
def plays():
    return (
        generate_edge_case_tables()["play_history"]
        + [make_play(99, "never followed", 0)] * 200
    )


def test_heavy_hitters_meet_error_bounds_on_long_tail_data(spark):
    skewed_track_expr = (
        "array('', 'mid' || int(sqrt(id / 10)), string(id))[int(id % 3)]"
    )
    plays_df = spark.range(0, 300_000, 1, 7).select(
        expr(skewed_track_expr).alias("track_id")
    )
    exact_counts = dict(collect_sorted_rows(plays_df.groupBy("track_id").count()))
    actual = collect_sorted_rows(sketches.heavy_hitter_tracks(plays_df))
    assert {track for track, count in exact_counts.items() if count >= 600} <= {
        row[0] for row in actual
    }
    for track, estimate, total in actual:
        assert (
            total == 300_000
            and exact_counts[track] >= 300
            and abs(estimate - exact_counts[track]) <= 300
        )


def test_distinct_listener_estimates_are_accurate_at_low_and_high_cardinality(spark):
    plays_df = spark.range(1, 400_000).selectExpr(
        "string(int(log2(id))) track_id", "id div 3 user_id"
    )
    exact_counts = dict(
        collect_sorted_rows(plays_df.groupBy("track_id").agg(count_distinct("user_id")))
    )
    actual = collect_sorted_rows(sketches.track_audience(plays_df))
    assert len(actual) == len(exact_counts)
    for track, times_played, estimate in actual:
        assert 1 <= estimate <= times_played
        assert estimate == pytest.approx(exact_counts[track], rel=0.05, abs=1)


def test_rolling_reach_estimates_distinct_counts_per_window(spark, data_dir, inputs):
    rows = collect_sorted_rows(inputs.history, "played_at", "user_id", "track_id")
    actual = collect_sorted_rows(charts.approx_rolling_reach(spark, data_dir))
    assert [row[0] for row in actual] == sorted({row[0].date() for row in rows})
    for day, count, *estimates in actual:
        _, listeners, tracks = zip(
            *[row for row in rows if 0 <= (day - row[0].date()).days < 28]
        )
        assert count == len(listeners)
        assert estimates == pytest.approx(
            [len(set(listeners)), len(set(tracks))], rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, plays):
    values = defaultdict(list)
    for row in plays * 5:
        for feature in CONTINUOUS_FEATURES:
            if row.get(feature) is not None and isfinite(row[feature]):
                values[row["played_at"].date().replace(day=1), feature].append(
                    row[feature]
                )
    actual = collect_sorted_rows(
        sketches.monthly_quantiles(history(spark, [*plays * 5, make_play(1, "a", 1e6)]))
    )
    assert len(actual) == 5 * len(values)
    for month, feature, percentile, count, value in actual:
        sorted_values = sorted(values[month, feature])
        tolerance = count / 100 + 1
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_similar_listeners_have_high_recall_and_no_false_positives(
    spark, data_dir, inputs
):
    tracks_by_user = defaultdict(set)
    for user, track in collect_sorted_rows(inputs.history, "user_id", "track_id"):
        tracks_by_user[user].add(track)
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(tracks_by_user.items(), 2)
        if min(len(x), len(y)) >= 10 and 2 * len(x & y) >= len(x | y)
    }
    actual = set(
        collect_sorted_rows(discovery.approx_similar_listeners(spark, data_dir))
    )
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 0


def test_similar_tracks_approximate_five_nearest_neighbours(spark, data_dir, inputs):
    vectors = {
        row[0]: row[1:]
        for row in collect_sorted_rows(build_feature_vectors(inputs.track_features))
    }
    feature_matrix = np.array(list(vectors.values()))
    kth_distances = {
        t: np.sort(np.linalg.norm(feature_matrix - v, axis=1))[5]
        for t, v in vectors.items()
    }
    actual = collect_sorted_rows(
        discovery.approx_similar_tracks(spark, data_dir), "track_id", "distance"
    )
    assert len(actual) == 5 * len(vectors)
    assert (
        np.mean([distance <= kth_distances[track] + 1e-9 for track, distance in actual])
        >= 0.9
    )


def build_transition_matrix(plays):
    """Return the sorted track IDs and their transition probability matrix."""
    tracks = sorted({row["track_id"] for row in plays})
    sorted_plays = sorted(
        {(row["user_id"], row["played_at"], row["track_id"]) for row in plays}
    )
    weights = np.zeros((len(tracks), len(tracks)))
    for prev, curr in zip(sorted_plays, sorted_plays[1:]):
        if (
            prev[0] == curr[0]
            and prev[2] != curr[2]
            and (curr[1] - prev[1]).total_seconds() <= 1800
        ):
            weights[tracks.index(prev[2]), tracks.index(curr[2])] += 1
    return tracks, weights / weights.sum(axis=1, keepdims=True).clip(1)


def compute_random_walk_scores(transition_matrix, restart_vector, iterations):
    scores = restart_vector
    for _ in range(iterations):
        propagated_scores = 0.85 * scores @ transition_matrix
        scores = propagated_scores + (1 - propagated_scores.sum()) * restart_vector
    return scores


def test_flow_rank_matches_power_iteration(spark, plays):
    tracks, transition_matrix = build_transition_matrix(plays)
    expected = compute_random_walk_scores(
        transition_matrix, np.full(len(tracks), 1 / len(tracks)), 20
    )
    actual = dict(collect_sorted_rows(flow.flow_rank(history(spark, plays))))
    assert actual == pytest.approx(dict(zip(tracks, expected)), rel=1e-10)


def test_track_radio_matches_random_walk_with_restart(spark, plays):
    tracks, transition_matrix = build_transition_matrix(plays)
    play_counts = Counter(row["track_id"] for row in plays)
    radios = defaultdict(dict)
    for seed_track, _, track, score in collect_sorted_rows(
        flow.build_track_radio(history(spark, plays))
    ):
        radios[seed_track][track] = score
    for seed_track in sorted(tracks, key=lambda track: -play_counts[track])[:10]:
        scores = dict(
            zip(
                tracks,
                compute_random_walk_scores(
                    transition_matrix, np.eye(len(tracks))[tracks.index(seed_track)], 10
                ),
            )
        )
        ranked_scores = sorted(
            (s for track, s in scores.items() if track != seed_track and s > 0),
            reverse=True,
        )
        radio = radios.pop(seed_track, {})
        assert list(radio.values()) == pytest.approx(ranked_scores[:20])
        assert radio == pytest.approx({track: scores[track] for track in radio})
    assert not radios
