"""Listening behaviour queries: play volume, time of day, sessions, skips and retention."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.models.skips import predict_skips
from spinledger.models.unusual_listeners import flag_listeners
from spinledger.plans import habits, sequences
from spinledger.sources.inputs import Inputs


def recent_plays_feed(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each listener's 50 latest plays, newest first, in Pacific time."""
    return habits.recent_plays(Inputs(spark, data_dir, history).history)


def listener_monthly_recap(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return play volume, top track, busiest day and mood per listener and month."""
    return habits.monthly_recap(Inputs(spark, data_dir, history).history)


def listening_time_totals(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Roll up listening time by day, by month and overall, in Pacific time."""
    return habits.time_totals(Inputs(spark, data_dir, history).history)


def listening_clock(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Aggregate listening activity and track energy by local weekday and hour."""
    inputs = Inputs(spark, data_dir, history)
    return habits.listening_clock(inputs.history, inputs.listeners)


def listening_streaks(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each listener's longest streak of consecutive listening days."""
    return habits.streaks(Inputs(spark, data_dir, history).history)


def weekly_discovery(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return new-track counts and library growth per listener and week."""
    return habits.weekly_discovery(Inputs(spark, data_dir, history).history)


def listener_cohorts(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by their first play."""
    return habits.cohorts(Inputs(spark, data_dir, history).history)


def listening_sessions(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Split each listener's plays into sessions at inactivity gaps of more than 30 minutes."""
    return sequences.sessions(Inputs(spark, data_dir, history).history)


def track_skip_rates(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute each track's skip rate, inferring skips from the time until the next play."""
    return sequences.skip_rates(Inputs(spark, data_dir, history).history)


def track_transitions(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return the track-to-track transitions within listening sessions."""
    return sequences.transitions(Inputs(spark, data_dir, history).history)


def skip_prediction(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = datetime(2024, 10, 15, tzinfo=timezone.utc),
    history: str | None = None,
) -> DataFrame:
    """Return the skip probability and actual outcome for plays at or after ``learn_before``."""
    return predict_skips(Inputs(spark, data_dir, history).history, learn_before)


def unusual_listeners(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each listener's play volume, hours and repetition, flagging likely venues or bots."""
    inputs = Inputs(spark, data_dir, history)
    return flag_listeners(inputs.history, inputs.listeners)


def screen_held_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely venues or bots among the accounts withheld from the history."""
    plays = Inputs(spark, data_dir).held_plays
    time_zones = plays.groupBy("user_id").agg(F.max("time_zone").alias("time_zone"))
    return flag_listeners(plays, time_zones)
