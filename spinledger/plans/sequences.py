"""Play sequence analysis: sessionization, skip detection and track transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
)

from spinledger.functions.instants import micros_between, time_bucket
from spinledger.operators.joins import HotKeys, skew_join
from spinledger.operators.ordered import assign_session_slots, with_next_row
from spinledger.plans.plays import PLAY_NATURAL_KEY, distinct_plays
from spinledger.sources.scratch import checkpoint

# Maximum gap between the start times of consecutive plays in the same session.
SESSION_GAP = timedelta(minutes=30)

PLAY_ORDER = ("played_at", "track_id")


def sessions(history: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each listener's numbered sessions with first and last plays, and play and track counts."""
    plays = distinct_plays(history)
    slots = assign_session_slots(plays, ["user_id"], "played_at", "played_at", gap)
    join_keys = ["user_id", "slot"]
    play_bucket = time_bucket("played_at", gap)
    hot_keys = HotKeys.of(
        history.withColumn("slot", play_bucket), join_keys, *PLAY_ORDER
    )
    bucketed = plays.withColumn("slot", play_bucket)
    sessionized = skew_join(
        bucketed, slots.select(*join_keys, "session_no"), join_keys, "inner", hot_keys
    )
    session_tracks = sessionized.groupBy("user_id", "session_no", "track_id").agg(
        F.min("played_at").alias("earliest"),
        F.max("played_at").alias("latest"),
        count("*").alias("plays"),
    )
    return session_tracks.groupBy("user_id", "session_no").agg(
        F.min("earliest").alias("started_at"),
        F.max("latest").alias("last_played_at"),
        F.min(struct("earliest", "track_id"))["track_id"].alias("first_track_id"),
        F.max(struct("latest", "track_id"))["track_id"].alias("last_track_id"),
        F.sum("plays").alias("plays"),
        count("*").alias("tracks"),
    )


def merge_sessions(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each listener's session intervals that overlap or are within ``gap`` of each other."""
    total_plays = F.sum("plays").alias("plays")
    return (
        assign_session_slots(
            intervals, ["user_id"], "started_at", "last_played_at", gap, total_plays
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("slot_start").alias("started_at"),
            F.max("slot_end").alias("last_played_at"),
            total_plays,
        )
        .drop("session_no")
    )


def plays_with_skips(history: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Flag each distinct play as ``skipped`` if the next one starts before the track's midpoint.

    The flag is null without a track duration or a later start time in the same session.
    """
    plays = history.groupBy(*PLAY_NATURAL_KEY).agg(
        F.max("duration_ms").alias("duration_ms")
    )
    next_start = col("following.played_at")
    duration_ms = col("duration_ms")
    elapsed_ms = micros_between("played_at", next_start) / 1000
    return with_next_row(plays, ["user_id"], PLAY_ORDER, gap).select(
        *PLAY_NATURAL_KEY,
        next_start.alias("next_played_at"),
        when((duration_ms > 0) & (elapsed_ms > 0), elapsed_ms * 2 < duration_ms).alias(
            "skipped"
        ),
    )


def skip_rates(history: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute each track's skip count and rate over plays with a non-null ``skipped`` flag."""
    return (
        plays_with_skips(history, gap)
        .groupBy("track_id")
        .agg(
            count("*").alias("plays"),
            count("skipped").alias("judged"),
            count_if("skipped").alias("skipped"),
        )
        .withColumn("skip_rate", try_divide("skipped", "judged"))
    )


def consecutive_play_pairs(
    history: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per pair of consecutive plays within a session."""
    plays = with_next_row(distinct_plays(history), ["user_id"], PLAY_ORDER, gap)
    return plays.select(
        "user_id",
        col("track_id").alias("from_track_id"),
        col("following.track_id").alias("to_track_id"),
    ).filter(col("to_track_id").isNotNull())


def transitions(history: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the count, distinct listeners and probability of each track-to-track transition."""
    play_pairs = consecutive_play_pairs(history, gap)
    pair_counts = checkpoint(
        play_pairs.groupBy("from_track_id", "to_track_id").agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("listeners"),
        )
    )
    outgoing_totals = pair_counts.groupBy("from_track_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return skew_join(pair_counts, outgoing_totals, ["from_track_id"]).select(
        *pair_counts.columns, (col("transitions") / col("leaving")).alias("probability")
    )
