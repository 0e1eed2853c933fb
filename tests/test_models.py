"""Tests for the ML models: invariants on small edge-case inputs and accuracy on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timezone
from math import nan
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from spinledger.jobs import summaries
from spinledger.models.fair_chart import fair_top_songs
from spinledger.models.recommendations import recommend
from spinledger.models.skips import predict_skips
from spinledger.models.sound_estimates import estimate_mood
from spinledger.models.sound_space import fit_style_clusters
from spinledger.models.unusual_listeners import flag_listeners
from spinledger.models.variants import match_variants
from spinledger.operators.ordered import with_running
from spinledger.plans.sequences import plays_with_skips
from spinledger.plans.sound import build_feature_vectors
from spinledger.queries import discovery, listening, sound
from spinledger.schemas import MOOD_FEATURES
from tests.builders import (
    timestamp_at,
    create_track_features_df,
    columns,
    history,
    make_play,
    collect_sorted_rows,
)

TRAIN_TEST_CUTOFF = datetime(2024, 10, 15, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def points(inputs):
    return np.array(
        [
            row[1:]
            for row in collect_sorted_rows(build_feature_vectors(inputs.track_features))
        ]
    )


def test_style_clusters_are_compact_and_converged(spark, data_dir, points):
    _, clusters, actual_distances = map(
        np.array, zip(*collect_sorted_rows(sound.track_sound_clusters(spark, data_dir)))
    )
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual_distances, distances[np.arange(len(points)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.97
    assert (actual_distances**2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_few_close_points_each_get_their_own_persisted_cluster(
    spark, warehouse, distinct
):
    tracks = {f"t{n}": [n % distinct / 100] * 7 for n in range(40)}
    features_df = create_track_features_df(
        spark, tracks | {"loud": [1.1] * 7, "unknown": [nan] * 7, "bare": []}
    )
    assignments = collect_sorted_rows(
        summaries.publish_sound_styles(features_df, warehouse), "track_id", "cluster"
    )
    assert (
        len(assignments) == 40
        and len({cluster for _, cluster in assignments}) == distinct
    )
    assert (
        len({(tracks[track][0], cluster) for track, cluster in assignments}) == distinct
    )
    assert (
        collect_sorted_rows(summaries.assign_sound_styles(features_df, warehouse))
        == assignments
    )


def test_sound_map_matches_pca_projection(spark, data_dir, points):
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    oriented_axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    actual = [
        row[1:] for row in collect_sorted_rows(sound.track_sound_map(spark, data_dir))
    ]
    np.testing.assert_allclose(actual, centred @ oriented_axes.T, atol=1e-9)


def test_recommendations_beat_popularity_baseline_on_held_out_plays(
    spark, data_dir, inputs
):
    train_tracks, test_pairs = defaultdict(set), set()
    for user, track, played_at in collect_sorted_rows(
        inputs.history, "user_id", "track_id", "played_at"
    ):
        if played_at < TRAIN_TEST_CUTOFF:
            train_tracks[user].add(track)
        else:
            test_pairs.add((user, track))
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = {
        (u, t)
        for u in train_tracks
        for t in [t for t in popular_tracks if t not in train_tracks[u]][:10]
    }

    recommendations = set(
        collect_sorted_rows(
            discovery.track_recommendations(spark, data_dir), "user_id", "track_id"
        )
    )
    assert len(recommendations) == 10 * len(train_tracks)
    assert all(
        track in listener_counts and track not in train_tracks[user]
        for user, track in recommendations
    )
    assert len(recommendations & test_pairs) > 1.3 * len(baseline & test_pairs)


def test_each_user_gets_all_available_recommendations_up_to_limit(spark):
    tracks_by_user = {1: range(2500), 2: range(3, 2500), 3: range(2480), 4: [0]}
    plays = [
        make_play(user, f"t{n}", n)
        for user, tracks in tracks_by_user.items()
        for n in tracks
    ]
    recommendations = collect_sorted_rows(recommend(history(spark, plays)))
    assert Counter(user for user, *_ in recommendations) == {2: 3, 3: 10, 4: 10}
    assert all(
        int(track[1:]) not in tracks_by_user[user]
        for user, _, track, _ in recommendations
    )
    assert all(
        a[3] >= b[3]
        for a, b in zip(recommendations, recommendations[1:])
        if a[0] == b[0]
    )


def test_mood_estimates_beat_mean_baseline_on_labelled_tracks(spark, data_dir, inputs):
    known_moods = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            build_feature_vectors(inputs.track_features, MOOD_FEATURES)
        )
    }
    predictions = collect_sorted_rows(sound.estimate_track_sound(spark, data_dir))
    assert [row[:1] for row in predictions] == sorted(
        set(collect_sorted_rows(inputs.history, "track_id"))
    )
    assert all(row[1] == (row[0] in known_moods) for row in predictions)
    assert all(0 <= min(row[2:]) <= max(row[2:]) <= 1 for row in predictions)
    labels, estimates = map(
        np.array,
        zip(*[(known_moods[row[0]], row[2:]) for row in predictions if row[1]]),
    )
    assert ((labels - estimates) ** 2).sum() < 0.4 * (
        (labels - labels.mean(axis=0)) ** 2
    ).sum()


def test_mood_estimate_has_no_target_leakage(spark):
    plays_df = history(
        spark,
        [make_play(1, "a", 0), make_play(1, "b", 1), make_play(2, "c", 0, artists="")],
    )
    results = [
        collect_sorted_rows(
            estimate_mood(
                plays_df,
                create_track_features_df(spark, {"a": own_features, "b": [0.2] * 7}),
            )
        )
        for own_features in ([0.9] * 7, [nan] * 7)
    ]
    assert results[0][0][2:] == pytest.approx(results[1][0][2:], abs=1e-12)
    assert results[1][1] == ("b", True, 0.5, 0.5, 0.5)


def test_style_clustering_warns_when_not_converged(inputs):
    with pytest.warns(UserWarning, match="not settled"):
        fit_style_clusters(inputs.track_features, tolerance=0, max_iterations=1)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_skip_predictions_beat_user_skip_rate_baseline_on_held_out_plays(
    spark, data_dir, inputs
):
    labelled_pdf = plays_with_skips(inputs.history).dropna().toArrow().to_pandas()
    train_pdf = labelled_pdf[labelled_pdf.played_at < TRAIN_TEST_CUTOFF]
    predictions_pdf = listening.skip_prediction(spark, data_dir).toArrow().to_pandas()
    user_skip_rates = predictions_pdf.user_id.map(
        train_pdf.groupby("user_id").skipped.mean()
    )
    baseline_auc = compute_roc_auc(
        user_skip_rates.fillna(train_pdf.skipped.mean()), predictions_pdf.skipped
    )
    assert len(predictions_pdf) == len(labelled_pdf) - len(train_pdf)
    assert (
        compute_roc_auc(predictions_pdf.skip_probability, predictions_pdf.skipped)
        > baseline_auc
    )
    assert predictions_pdf.skip_probability.mean() == pytest.approx(
        predictions_pdf.skipped.mean(), abs=0.05
    )


def test_skip_predictions_ignore_outcomes_after_cutoff(spark):
    def predict_with_later_plays(*later_minutes):
        plays = [
            make_play(1, "a", minutes) for minutes in (-9, -8, -0.5, *later_minutes)
        ]
        plays += [make_play(2, "a", 0), make_play(2, "b", later_minutes[0])]
        predictions_df = predict_skips(history(spark, plays), timestamp_at(0))
        return collect_sorted_rows(
            predictions_df.where("user_id = 2"), "skipped", "skip_probability"
        )

    [(short_skipped, short_probability)], [(long_skipped, long_probability)] = (
        predict_with_later_plays(0.2, 0.4),
        predict_with_later_plays(5, 10),
    )
    assert short_skipped and not long_skipped and short_probability == long_probability


@pytest.fixture(scope="module")
def mixed_accounts(spark):
    """Return plays and time zones for 30 regular users, a venue, two bots and a night-time user.

    One additional user has a single play and no time zone.
    """
    rng = Random(0)

    def make_random_plays(user, play_minutes, num_tracks=60):
        return [
            make_play(user, f"t{rng.randrange(num_tracks)}", minutes)
            for minutes in play_minutes
        ]

    def make_daily_schedule(start_minute, plays_per_day):
        return [
            d * 1440 + start_minute + n * 4 + rng.random()
            for d in range(12)
            for n in range(plays_per_day)
        ]

    plays = [
        row
        for user in range(30)
        for row in make_random_plays(user, make_daily_schedule(1080, 9 + user % 6))
    ]
    plays += make_random_plays(30, make_daily_schedule(420, 220))
    plays += make_random_plays(31, [720 + n / 10 for n in range(200)], num_tracks=1)
    plays += make_random_plays(
        32, [day * 1440 + n * 3 for day in range(8) for n in range(10)]
    )
    plays += make_random_plays(33, make_daily_schedule(120, 10)) + make_random_plays(
        34, [0]
    )
    return history(spark, plays + plays[:1] * 900), columns(
        spark, user_id=range(34), time_zone=["UTC"] * 34
    )


def test_flags_venues_and_bots_but_not_regular_users(mixed_accounts):
    scored_df = flag_listeners(*mixed_accounts)
    assert scored_df.where("score >= 0").count() == 35
    assert collect_sorted_rows(
        scored_df.where("is_unusual"), "user_id", "plays", "reasons"
    ) == [
        (30, 2640, "volume,long_hours,repetition"),
        (31, 200, "volume,bursts,repetition,clockwork,cut_short"),
        (32, 80, "clockwork"),
    ]


def compute_precision_recall(prediction_label_df) -> tuple[float, float]:
    confusion_matrix = Counter(collect_sorted_rows(prediction_label_df))
    true_positives = confusion_matrix[True, True]
    return true_positives / (
        true_positives + confusion_matrix[True, False]
    ), true_positives / (true_positives + confusion_matrix[False, True])


def test_account_screening_agrees_with_manual_reviews(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    reviews_df = spark.read.parquet(f"{dataset_dir}/listener_reviews.parquet").where(
        "verdict != 'unsure'"
    )
    labelled_df = listening.screen_held_accounts(spark, dataset_dir).join(
        reviews_df, "user_id"
    )
    assert (
        min(
            compute_precision_recall(
                labelled_df.selectExpr("is_unusual", "verdict != 'person'")
            )
        )
        >= 0.9
    )


def test_variant_matching_agrees_with_manual_reviews(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    song_by_track = dict(
        collect_sorted_rows(
            discovery.match_catalogue_variants(spark, dataset_dir),
            "track_id",
            "song_id",
        )
    )
    reviews = (
        spark.read.parquet(f"{dataset_dir}/track_pair_reviews.parquet")
        .dropna()
        .collect()
    )
    known_pairs = [
        row for row in reviews if {row.track_a, row.track_b} <= song_by_track.keys()
    ]
    predictions = [
        song_by_track[row.track_a] == song_by_track[row.track_b] for row in known_pairs
    ]
    labelled_df = columns(
        spark, linked=predictions, same_song=[row.same_song for row in known_pairs]
    )
    assert min(compute_precision_recall(labelled_df)) >= 0.93


def test_fair_chart_counts_distinct_plays_of_unflagged_accounts(spark, mixed_accounts):
    plays = set(
        collect_sorted_rows(mixed_accounts[0], "user_id", "track_id", "played_at")
    )
    play_counts = Counter(track for user, track, _ in plays if user not in (30, 31, 32))
    top_tracks = sorted(play_counts.items(), key=lambda entry: (-entry[1], entry[0]))[
        :10
    ]
    chart_df = fair_top_songs(*mixed_accounts, create_track_features_df(spark, {}))
    assert collect_sorted_rows(chart_df, "rank", "song_id", "plays") == [
        (n, *e) for n, e in enumerate(top_tracks, 1)
    ]


def test_fair_chart_aggregates_plays_across_song_variants(spark):
    titles = {"a": "Rain", "b": "Rain (Live)", "c": "RAIN - 2011 Remaster", "d": "Sun"}
    plays = [
        make_play(n, t, 0, track_name=titles[t]) for n, t in enumerate("abbcddd")
    ] * 2
    listeners_df = columns(spark, user_id=[0], time_zone=["UTC"])
    chart_df = fair_top_songs(
        history(spark, plays), listeners_df, create_track_features_df(spark, {})
    )
    assert collect_sorted_rows(chart_df) == [
        (1, "b", "Rain (Live)", 4, 4),
        (2, "d", "Sun", 3, 3),
    ]


def test_spelling_variants_match_each_other_at_any_title_length(spark):
    long_title = "".join(Random(0).choices("abcdefgh ", k=5000))
    songs = [
        [("Colour", "Ana", 200), ("Color", "Ana", 201)],
        [("Ax", "Ana", 90), ("Axe", "Ana", 90)],
        [
            (long_title, "Ana", None),
            (f"{long_title[:2500]}z{long_title[2500:]}", "Ana", 300),
        ],
        [("Harbour Lights", "!!!", 200), ("Harbour Lights (Live)", "!!!", 260)],
        [("Harbour Lights", "???", 200)],
        [("🌙", "Ana", 100), ("🌙 - Radio Edit", "Ana", 80)],
        [("Winter Gale", "Ana", 400), ("Winter Sale", "Ana", 400)],
        [("Winter Tale", "Ana", 150)],
    ]
    plays = [
        make_play(
            1,
            f"{song}.{n}",
            0,
            track_name=name,
            artists=artist,
            duration_ms=duration_s and duration_s * 1000,
        )
        for song, tracks in enumerate(songs)
        for n, (name, artist, duration_s) in enumerate(tracks)
    ]
    matches_df = match_variants(
        history(spark, plays + plays[-1:] * 9), create_track_features_df(spark, {})
    )
    expected = [(row["track_id"], row["track_id"][0] + ".0") for row in plays]
    assert collect_sorted_rows(matches_df, "track_id", "song_id") == expected


def test_variant_matching_sorts_only_numeric_columns_of_candidate_tracks(
    spark, monkeypatch
):
    captured_dfs = []

    def spy_with_running(df, *args, **kwargs):
        captured_dfs.append(df)
        return with_running(df, *args, **kwargs)

    monkeypatch.setattr("spinledger.models.variants.with_running", spy_with_running)
    songs = [
        ["A Longer Title"] * 20,
        ["Harbour Lights"] * 3 + ["Harbor Lights"],
        ["Intro"] * 2,
    ]
    plays = [
        make_play(1, f"{song}.{n:02}", 0, track_name=name)
        for song, names in enumerate(songs)
        for n, name in enumerate(names)
    ]
    matches_df = match_variants(
        history(spark, plays), create_track_features_df(spark, {})
    )
    expected = [(row["track_id"], row["track_id"][0] + ".00") for row in plays]
    assert collect_sorted_rows(matches_df, "track_id", "song_id") == expected
    # The songs with a spelling variant or a generic title have six tracks in total,
    # and each track appears in three sort groups.
    assert captured_dfs[0].count() == 18
    assert {dtype for _, dtype in captured_dfs[0].dtypes} <= {"int", "bigint", "double"}


def test_retitled_track_matches_spelling_variants_of_shorter_and_longer_duration(spark):
    titles = [
        ("1", "Winter Gales"),
        ("2", "Winter Gale"),
        ("2", "Winter Gale - Remastered"),
    ]
    plays = [
        make_play(
            1,
            artist + track,
            0,
            track_name=name,
            artists=artist,
            duration_ms=durations[track] * 1000,
        )
        for artist, durations in {
            "Ana": {"1": 100, "2": 200},
            "Bo": {"1": 300, "2": 200},
        }.items()
        for track, name in titles
    ]
    matches_df = match_variants(
        history(spark, plays), create_track_features_df(spark, {})
    )
    assert collect_sorted_rows(matches_df, "song_id") == [
        ("Ana2",),
        ("Ana2",),
        ("Bo2",),
        ("Bo2",),
    ]


def test_matches_variants_but_not_different_songs(spark):
    variants = {
        "lead": [("Harbour Lights", "Ana, Bo")],
        "same_title": [(" HARBOUR  LÍGHTS!", "Bo, Ana")],
        "version": [
            ("Harbour Lights - 2011 Remastered", "Ana"),
            ('Harbour Lights, "Live" (Radio Edit)', "ana, Cy"),
        ],
        "respelled": [("Harbor Lights (Live)", "Ana")],
    }
    variant_tracks = {
        f"{relation}{n}": t
        for relation, tracks in variants.items()
        for n, t in enumerate(tracks)
    }
    other_tracks = {
        "cover": ("Harbour Lights", "Cy"),
        "sequel": ("Harbour Lights 2", "Ana"),
        "reprise": ("Harbour Lights (Reprise)", "Ana"),
        "other sound": ("Harbour Nights", "Ana"),
        "short": ("Rain", "Ana"),
        "also short": ("Pain", "Ana"),
        "intro": ("Intro", "Ana"),
        "longer intro": ("Intro", "Ana"),
        "blank": ("", ""),
        "also blank": ("?", ""),
    }
    plays = [
        make_play(
            1, track, 0, track_name=name, artists=artists, duration_ms=len(track) * 9000
        )
        for track, (name, artists) in (variant_tracks | other_tracks).items()
    ]
    features_df = create_track_features_df(
        spark, {"lead0": [0.1] * 7, "other sound": [0.9] * 7}
    )
    matches_df = match_variants(history(spark, plays + plays[:1]), features_df)
    expected = [(track, "lead0", track[:-1], 6) for track in variant_tracks]
    expected += [(track, track, "lead", 1) for track in other_tracks]
    assert collect_sorted_rows(
        matches_df, "track_id", "song_id", "relation", "song_plays"
    ) == sorted(expected)
