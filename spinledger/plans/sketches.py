"""Approximate aggregations using fixed-size mergeable sketches, for when exact ones are too costly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    trunc,
    xxhash64,
)

from spinledger.functions.instants import utc_date
from spinledger.functions.measures import finite_or_null
from spinledger.schemas import CONTINUOUS_FEATURES

# The error of a frequent-items sketch with k counters is at most 3.5 / k of the row count.
SKETCH_ERROR_FACTOR = 3.5

# Partial sketches are first merged into this many groups so that no single task reads them all.
MERGE_GROUPS = 256

# HyperLogLog sketches of 2^12 and 2^14 registers have standard errors of 1.6% and 0.8%.
AUDIENCE_HLL_PRECISION = 12
REACH_HLL_PRECISION = 14

# A KLL sketch of this size has a normalized rank error of about 0.3%.
KLL_SIZE = 1000


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("group")


def heavy_hitter_tracks(history: DataFrame, min_share: float = 1 / 500) -> DataFrame:
    """Return every track with at least ``min_share`` of plays, and none below half that share.

    Builds frequent-items sketches in a single scan, avoiding a shuffle by track. The count error
    is at most ``min_share / 4`` of the total row count.
    """
    error_margin = min_share / 4
    num_counters = round(SKETCH_ERROR_FACTOR / error_margin)
    sketches = history.groupBy(_merge_group()).agg(
        expr(f"approx_top_k_accumulate(track_id, {num_counters})").alias("sketch"),
        count("*").alias("plays"),
    )
    # Spark cannot combine zero sketches. Grouping by a literal yields no group for empty input.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("plays").alias("total_plays"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters}))", "total_plays"
        )
        .filter(col("count") >= col("total_plays") * (min_share - error_margin))
        .toDF("track_id", "estimated_plays", "total_plays")
    )


def track_audience(history: DataFrame) -> DataFrame:
    """Compute the exact play count and approximate distinct listener count per track."""
    estimated_listeners = hll_sketch_estimate(
        hll_sketch_agg("user_id", AUDIENCE_HLL_PRECISION)
    )
    return history.groupBy("track_id").agg(
        count("*").alias("times_played"),
        least(greatest(estimated_listeners, lit(1)), count("*")).alias(
            "estimated_listeners"
        ),
    )


def daily_reach(history: DataFrame) -> DataFrame:
    """Compute play counts and listener and track HLL sketches (at most 16 KB each) per UTC day."""
    return history.groupBy(utc_date("played_at").alias("play_day")).agg(
        count("*").alias("plays"),
        hll_sketch_agg("user_id", REACH_HLL_PRECISION).alias("listeners"),
        # Hash the id first because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("track_id"), REACH_HLL_PRECISION).alias("tracks"),
    )


def rolling_reach(daily_sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute trailing-window plays and estimated listeners and tracks per ``daily_reach`` day."""
    day_offset = explode(sequence(lit(0), lit(window_days - 1)))
    window_totals = (
        daily_sketches.withColumn("age", day_offset)
        .groupBy(date_add("play_day", "age").alias("play_day"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("plays").alias("window_plays"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias(
                "estimated_listeners"
            ),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("estimated_tracks"),
        )
    )
    return window_totals.filter(col("youngest") == 0).drop("youngest")


def monthly_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each continuous feature per UTC month using KLL sketches."""
    month = trunc(utc_date("played_at"), "month").alias("month_start")
    sketches = history.groupBy(month, _merge_group()).agg(
        *[
            kll_sketch_agg_double(finite_or_null(c), KLL_SIZE).alias(c)
            for c in CONTINUOUS_FEATURES
        ]
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_double("sketch", probabilities)
    return (
        sketches.unpivot("month_start", CONTINUOUS_FEATURES, "feature", "sketch")
        .groupBy("month_start", "feature")
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .select("*", explode(map_from_arrays(lit(list(percentiles)), quantiles)))
        .selectExpr("month_start", "feature", "key AS percent", "value_count", "value")
    )
