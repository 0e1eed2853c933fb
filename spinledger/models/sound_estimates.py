"""Estimate a track's mood features from its artist and its audience."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    struct,
    substring_index,
    try_divide,
    zeroifnull,
)

from spinledger.operators.joins import skew_join
from spinledger.plans.sound import build_feature_vectors
from spinledger.schemas import MOOD_FEATURES
from spinledger.sources.scratch import checkpoint

# Prior weights, in labelled tracks, for each level of smoothing from catalogue to artist.
LISTENER_PRIOR = 3.0
ARTIST_PRIOR = 0.3

# Listeners mix styles, so their averages lie closer to the global mean than individual tracks do.
AUDIENCE_GAIN = 1.5

_LABELS = ("known", *MOOD_FEATURES)


def _sum_labels(alias: str) -> Column:
    return struct(*[F.sum(label).alias(label) for label in _LABELS]).alias(alias)


def _leave_one_out_total(totals_col: str, label: str) -> Column:
    """Return the group total excluding the current row's track."""
    return col(totals_col)[label] - col(label)


def estimate_mood(history: DataFrame, track_features: DataFrame) -> DataFrame:
    """Estimate danceability, energy and valence for every played track.

    The catalogue mean is adjusted towards the preferences of the track's listeners, then towards
    the lead artist's other tracks. All means are leave-one-out, so tracks where ``is_known`` is
    true can be used to evaluate the estimates.
    """
    lead_artist = substring_index("artists", ", ", 1)
    track_artists = history.select("track_id", lead_artist.alias("artist")).distinct()
    labels = build_feature_vectors(track_features, MOOD_FEATURES).withColumn(
        "known", lit(1.0)
    )
    tracks = checkpoint(
        track_artists.groupBy("track_id")
        .agg(F.min(nullif("artist", lit(""))).alias("artist"))
        .join(labels, "track_id", "left")
        .fillna(0.0, list(_LABELS))
    )
    artist_totals = tracks.groupBy("artist").agg(_sum_labels("by_artist"))
    predictors = (
        skew_join(tracks, artist_totals, ["artist"])
        .join(_aggregate_listener_preferences(history, tracks), "track_id")
        .withColumn("overall", tracks.agg(_sum_labels("overall")).scalar())
    )

    def estimate(name: str) -> Column:
        mean = try_divide(
            _leave_one_out_total("overall", name),
            _leave_one_out_total("overall", "known"),
        )
        mean = coalesce(mean, lit(0.5))
        offset = col("audience")[name] - col("audience.known") * mean
        total, count = (
            zeroifnull(_leave_one_out_total("by_artist", label))
            for label in (name, "known")
        )
        value = (total + ARTIST_PRIOR * (mean + AUDIENCE_GAIN * offset)) / (
            count + ARTIST_PRIOR
        )
        return least(greatest(value, lit(0.0)), lit(1.0)).alias(f"estimated_{name}")

    is_known = (col("known") > 0).alias("is_known")
    return predictors.select("track_id", is_known, *map(estimate, MOOD_FEATURES))


def _aggregate_listener_preferences(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Average the smoothed leave-one-out label means of each track's listeners."""
    pairs = history.select("user_id", "track_id").distinct()
    user_tracks = skew_join(pairs, tracks.drop("artist"), ["track_id"])
    library_totals = user_tracks.groupBy("user_id").agg(_sum_labels("library"))
    smoothed_size = _leave_one_out_total("library", "known") + LISTENER_PRIOR
    preferences = [
        avg(_leave_one_out_total("library", label) / smoothed_size).alias(label)
        for label in _LABELS
    ]
    return (
        skew_join(user_tracks, library_totals, ["user_id"])
        .groupBy("track_id")
        .agg(struct(*preferences).alias("audience"))
    )
