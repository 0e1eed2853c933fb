"""Detect anomalous accounts that behave like a venue or a bot rather than a person.

Every account is scored, regardless of play count. Each signal uses a lower confidence bound, so a
few odd-looking plays do not flag an account, while a few dozen automated ones do.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    when,
    zeroifnull,
)

from spinledger.functions.basics import concat_matching_names
from spinledger.functions.instants import local_date, local_hour, micros_between
from spinledger.operators.ordered import with_next_row
from spinledger.plans.habits import with_listener_time_zone
from spinledger.plans.plays import PLAY_NATURAL_KEY
from spinledger.plans.sequences import PLAY_ORDER, SESSION_GAP
from spinledger.sources.scratch import checkpoint

# The inclusive range of local night hours, and the assumed number of consecutive hours of sleep.
NIGHT_HOURS = (1, 4)
SLEEP_HOURS = 7

# Two intervals between plays match if their lengths, or their pauses, are equal at this precision.
STEP_PRECISION = timedelta(seconds=1)
PAUSE_PRECISION = timedelta(milliseconds=200)


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds at which listening behaviour is flagged as anomalous."""

    # Z-score of the lower confidence bound that must reach each signal's threshold.
    caution: float = 1.645
    # ``volume``: plays per active day must reach both this minimum and this multiple of the median.
    daily_plays: float = 30
    times_median: float = 3
    # ``long_hours``: average number of distinct hours with plays per active day.
    daily_hours: float = 12
    # ``sleepless``: share of active hours in the account's quietest window of SLEEP_HOURS.
    sleepless_share: float = 0.08
    # ``bursts``: number of plays started within one clock hour.
    hourly_plays: int = 75
    # ``repetition``: the top track's share of plays, or the average number of plays per track.
    top_track_share: float = 0.6
    plays_per_track: float = 30
    # ``clockwork``: share of intervals between plays that have the same length or pause.
    same_step_share: float = 0.3
    # ``cut_short``: share of plays that end before the track's halfway point.
    skip_share: float = 0.8


def compute_listener_features(history: DataFrame, listeners: DataFrame) -> DataFrame:
    """Compute per-listener volume, time, repetition and pace features from deduplicated plays."""
    plays = history.groupBy(*PLAY_NATURAL_KEY).agg(
        F.max("duration_ms").alias("duration_ms")
    )
    plays = checkpoint(plays)
    track_counts = plays.groupBy("user_id", "track_id").count()
    track_stats = track_counts.groupBy("user_id").agg(
        F.count("*").alias("tracks"), F.max("count").alias("top_track_plays")
    )
    time_stats = _aggregate_time_features(plays, listeners)
    return time_stats.join(track_stats, "user_id").join(
        _aggregate_pace_features(plays), "user_id", "left"
    )


def flag_listeners(
    history: DataFrame,
    listeners: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Add ``score``, ``is_unusual`` and ``reasons`` to the output of ``compute_listener_features``.

    ``score`` is the highest ratio of a signal to its threshold. Scores of 1 or more are flagged.
    """
    features = checkpoint(compute_listener_features(history, listeners))
    median = features.agg(
        percentile_approx(col("plays") / col("active_days"), 0.5)
    ).first()[0]
    max_daily_plays = max(
        thresholds.daily_plays, thresholds.times_median * (median or 0)
    )
    z = thresholds.caution

    def count_lower_bound(count_col: str) -> Column:
        return greatest(sqrt(count_col) - z / 2, lit(0.0)) ** 2

    def wilson_lower_bound(hits: Column, total_col: str) -> Column:
        """Return the Wilson lower bound, adding two pseudo-failures to dampen small samples."""
        n = col(total_col) + 2.0
        spread = sqrt(hits * (n - hits) / n + z * z / 4)
        return zeroifnull((hits + z * z / 2 - z * spread) / (n + z * z))

    signals = {
        "volume": count_lower_bound("plays") / col("active_days") / max_daily_plays,
        "long_hours": count_lower_bound("active_hours")
        / col("active_days")
        / thresholds.daily_hours,
        "sleepless": wilson_lower_bound(col("sleep_hours"), "active_hours")
        / thresholds.sleepless_share,
        "bursts": count_lower_bound("busiest_hour_plays") / thresholds.hourly_plays,
        "repetition": greatest(
            wilson_lower_bound(col("top_track_plays") - 1, "plays")
            / thresholds.top_track_share,
            count_lower_bound("plays") / col("tracks") / thresholds.plays_per_track,
        ),
        "clockwork": wilson_lower_bound(col("same_steps") - 1, "steps")
        / thresholds.same_step_share,
        "cut_short": wilson_lower_bound(col("skips"), "steps") / thresholds.skip_share,
    }
    score = greatest(*signals.values())
    reasons = concat_matching_names(
        {name: signal >= 1 for name, signal in signals.items()}
    )
    return features.withColumns(
        {"score": score, "is_unusual": score >= 1, "reasons": reasons}
    )


def _aggregate_time_features(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    zone, count = col("time_zone"), col("count")
    day = local_date("played_at", zone)
    hour = local_hour("played_at", zone)
    hourly_counts = (
        with_listener_time_zone(plays, listeners)
        .groupBy("user_id", "has_time_zone", day.alias("day"), hour.alias("hour"))
        .count()
    )
    night_plays = when(col("hour").between(*NIGHT_HOURS), count).otherwise(0)
    window_counts = [
        f"count_if(pmod(hour - {start}, 24) < {SLEEP_HOURS})" for start in range(24)
    ]
    time_stats = hourly_counts.groupBy("user_id", "has_time_zone").agg(
        F.sum(count).alias("plays"),
        count_distinct("day").alias("active_days"),
        F.count("*").alias("active_hours"),
        expr(f"least({', '.join(window_counts)})").alias("sleep_hours"),
        F.max(count).alias("busiest_hour_plays"),
        when(col("has_time_zone"), F.sum(night_plays) / F.sum(count)).alias(
            "night_share"
        ),
    )
    return time_stats.drop("has_time_zone")


def _aggregate_pace_features(plays: DataFrame) -> DataFrame:
    """Count in-session play intervals (``steps``), skips and the most common interval or pause."""
    interval_ms = micros_between("played_at", "following.played_at") / 1000
    millisecond = timedelta(milliseconds=1)
    buckets = array(
        F.round(interval_ms / (STEP_PRECISION / millisecond)),
        F.round((interval_ms - col("duration_ms")) / (PAUSE_PRECISION / millisecond)),
    )
    is_skip = (interval_ms * 2 < col("duration_ms")).alias("is_skip")
    bucket_counts = (
        with_next_row(plays, ["user_id"], PLAY_ORDER, SESSION_GAP)
        .filter(interval_ms > 0)
        .select("user_id", is_skip, posexplode(buckets).alias("way", "value"))
        .filter(isnotnull("value"))
        .groupBy("user_id", "way", "value")
        .agg(F.count("*").alias("steps"), count_if("is_skip").alias("skips"))
    )
    totals = [F.sum(when(col("way") == 0, col(c))).alias(c) for c in ("steps", "skips")]
    return bucket_counts.groupBy("user_id").agg(
        *totals, F.max("steps").alias("same_steps")
    )
