"""Audio feature statistics per listener, over time and across the catalogue."""

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    covar_pop,
    floor,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from spinledger.functions.basics import all_of
from spinledger.functions.instants import PACIFIC, local_date
from spinledger.functions.measures import finite_or_null, in_range
from spinledger.operators.picking import top_n_per_key
from spinledger.operators.quantiles import values_at_ranks
from spinledger.operators.shaping import stack_columns
from spinledger.plans.charts import CHART_SIZE, chart_order
from spinledger.plans.features import latest_features
from spinledger.schemas import (
    CONTINUOUS_FEATURES,
    MOOD_FEATURES,
    UNIT_INTERVAL_FEATURES,
)
from spinledger.sources.scratch import checkpoint


def build_feature_vectors(
    track_features: DataFrame, feature_cols: tuple[str, ...] = UNIT_INTERVAL_FEATURES
) -> DataFrame:
    """Return each track's latest ``feature_cols``, keeping only tracks with all values in range."""
    latest = latest_features(track_features, feature_cols)
    return latest.filter(all_of(map(in_range, feature_cols))).drop("fetched_at")


def _sums_and_counts(feature_cols: tuple[str, ...]) -> list[Column]:
    """Build partial sums and counts so that means can be computed after further aggregation."""
    sums = [F.sum(finite_or_null(name)).alias(f"{name}_sum") for name in feature_cols]
    return sums + [
        count(finite_or_null(name)).alias(f"{name}_count") for name in feature_cols
    ]


def listener_profiles(history: DataFrame, favourites: int = CHART_SIZE) -> DataFrame:
    """Compute the listener mean, top-track mean and global mean per listener and mood feature."""
    partial_aggs = _sums_and_counts(MOOD_FEATURES)
    means = struct(
        *[
            try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(c)
            for c in MOOD_FEATURES
        ]
    )
    track_totals = checkpoint(
        history.groupBy("user_id", "track_id").agg(
            count("*").alias("times_played"), *partial_aggs
        )
    )
    partial_cols = [
        f"{name}_{suffix}" for name in MOOD_FEATURES for suffix in ("sum", "count")
    ]
    listener_totals = track_totals.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in partial_cols]
    )
    top_track_means = (
        top_n_per_key(track_totals, ["user_id"], chart_order(), favourites)
        .groupBy("user_id")
        .agg(means.alias("favourite"))
    )

    def build_profile_columns(name: str) -> dict[str, Column]:
        return {
            "rated_plays": col(f"{name}_count"),
            "listener_mean": try_divide(f"{name}_sum", f"{name}_count"),
            "top_ten_mean": col(f"favourite.{name}"),
            "overall_mean": col(f"overall.{name}"),
        }

    return (
        listener_totals.join(top_track_means, "user_id")
        .withColumn("overall", listener_totals.agg(means).scalar())
        .select(
            "user_id", stack_columns("feature", MOOD_FEATURES, build_profile_columns)
        )
    )


def mood_trend(
    history: DataFrame, window_days: int = 7, zone: str = PACIFIC
) -> DataFrame:
    """Compute rolling means of valence and energy per listener and active day."""
    feature_cols = ("valence", "energy")
    daily_totals = history.groupBy(
        "user_id", local_date("played_at", zone).alias("play_day")
    ).agg(count("*").alias("plays"), *_sums_and_counts(feature_cols))
    listener_window = Window.partitionBy("user_id").orderBy(unix_date("play_day"))

    def rolling_sum(name: str) -> Column:
        return F.sum(name).over(listener_window.rangeBetween(1 - window_days, 0))

    means = {
        f"mean_{c}": try_divide(rolling_sum(f"{c}_sum"), rolling_sum(f"{c}_count"))
        for c in feature_cols
    }
    trend_cols = {"window_plays": rolling_sum("plays"), **means}
    return daily_totals.withColumns(trend_cols).select(
        "user_id", "play_day", "plays", *trend_cols
    )


def histograms(history: DataFrame, bins: int = 10) -> DataFrame:
    """Count plays and tracks per equal-width bin of each [0, 1] feature, including empty bins."""

    def assign_bin(name: str) -> Column:
        bin_index = least(floor(col(name) * bins), lit(bins - 1)).cast("int")
        return when(in_range(name), bin_index).alias(name)

    # Pre-aggregate before unpivoting, since a track's rows nearly always fall into the same bins.
    bin_counts = (
        history.groupBy("track_id", *map(assign_bin, UNIT_INTERVAL_FEATURES))
        .count()
        .unpivot(["track_id", "count"], UNIT_INTERVAL_FEATURES, "feature", "bin")
        .filter(col("bin").isNotNull())
    )
    all_bins = history.sparkSession.range(bins, numPartitions=1).select(
        stack_columns(
            "feature", UNIT_INTERVAL_FEATURES, lambda _: {"bin": col("id").cast("int")}
        )
    )
    return (
        bin_counts.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("feature", "bin")
        .agg(
            zeroifnull(F.sum("count")).alias("plays"),
            count_distinct("track_id").alias("tracks"),
        )
    )


def key_mode_mix(history: DataFrame) -> DataFrame:
    """Compute play and track counts, play share and exact median tempo per musical key and mode."""
    group_keys = ["pitch_class", "mode_name"]
    mode = col("mode")
    plays = history.select(
        when(col("key").between(0, 11), col("key"))
        .otherwise(-1)
        .cast("int")
        .alias(group_keys[0]),
        when(mode == 1, "major")
        .when(mode == 0, "minor")
        .otherwise("unknown")
        .alias(group_keys[1]),
        when(in_range("tempo"), col("tempo")).alias("tempo"),
        "track_id",
    )
    counts = plays.groupBy(*group_keys).agg(
        count("*").alias("plays"), count_distinct("track_id").alias("tracks")
    )
    median_bounds = values_at_ranks(
        plays,
        group_keys,
        "tempo",
        lower=lambda n: ceil(n / 2),
        upper=lambda n: floor(n / 2) + 1,
    )
    return counts.join(median_bounds, group_keys, "left").select(
        *counts.columns,
        (col("plays") / history.agg(count("*")).scalar()).alias("share"),
        (col("lower") / 2 + col("upper") / 2).alias("median_tempo"),
    )


def correlations(track_features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of continuous features, using one row per track."""
    feature_cols = sorted(CONTINUOUS_FEATURES)
    features = latest_features(track_features, CONTINUOUS_FEATURES).select(
        *[finite_or_null(name).alias(name) for name in feature_cols]
    )
    # Append an all-null row so that every pair appears in the result, even for an empty catalogue.
    features = features.unionByName(
        features.sparkSession.range(1).select(), allowMissingColumns=True
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', {a}, {b}" for a, b in combinations(feature_cols, 2)
    )
    feature_pairs = features.selectExpr(
        f"stack({comb(len(feature_cols), 2)}, {stack_args}) AS (feature_a, feature_b, a, b)"
    )

    is_complete = col("a").isNotNull() & col("b").isNotNull()
    a, b = (when(is_complete, col(name)) for name in "ab")
    # Compare min and max, since floating-point error can give a constant feature nonzero variance.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return feature_pairs.groupBy("feature_a", "feature_b").agg(
        count(a).alias("tracks"), when(both_vary, coefficient).alias("correlation")
    )
