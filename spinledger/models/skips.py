"""Predict, at the start of a play, whether the listener will skip the track."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

from spinledger.operators.joins import skew_join
from spinledger.plans.plays import PLAY_NATURAL_KEY
from spinledger.plans.sequences import plays_with_skips
from spinledger.sources.scratch import checkpoint

# Prior weight, in plays, for smoothing a listener's skip rate towards the global rate.
LISTENER_PRIOR = 5.0

# The precision of the normal prior on a track's effect on the log odds.
TRACK_PRECISION = 3.0


def predict_skips(history: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Return ``skip_probability`` and the outcome for each labelled play from ``train_cutoff`` on.

    The log odds are the sum of a listener effect and a track effect, both shrunk towards the global
    rate. The track effect is one Newton step on the residuals of the listener rates. Training uses
    only plays whose outcome was known before ``train_cutoff``.
    """
    labelled = checkpoint(plays_with_skips(history).filter(col("skipped").isNotNull()))
    training = labelled.filter(col("next_played_at") < lit(train_cutoff))
    skips = count_if("skipped")
    plays = count("*")
    rate = col("rate")

    global_rate = training.agg((skips + 0.5) / (plays + 1)).first()[0]
    listener_rates = training.groupBy("user_id").agg(
        ((skips + LISTENER_PRIOR * global_rate) / (plays + LISTENER_PRIOR)).alias(
            "rate"
        )
    )
    effect = (skips - F.sum(rate)) / (F.sum(rate * (1 - rate)) + TRACK_PRECISION)
    track_effects = (
        skew_join(training, listener_rates, ["user_id"])
        .groupBy("track_id")
        .agg(effect.alias("effect"))
    )

    holdout = labelled.filter(col("played_at") >= lit(train_cutoff))
    with_rates = skew_join(holdout, listener_rates, ["user_id"])
    scored = skew_join(with_rates, track_effects, ["track_id"])
    odds = rate / (1 - rate) * exp("effect")
    return scored.fillna({"rate": global_rate, "effect": 0.0}).select(
        *PLAY_NATURAL_KEY, "skipped", (1 - 1 / (1 + odds)).alias("skip_probability")
    )
