"""Data quality and ingestion latency audits for the play history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    unix_millis,
    when,
    zeroifnull,
)

from spinledger.functions.basics import any_of
from spinledger.functions.instants import utc_date
from spinledger.functions.measures import finite_or_null, has_measures, in_range
from spinledger.operators.quantiles import values_at_ranks
from spinledger.operators.shaping import stack_columns
from spinledger.schemas import FEATURE_COLUMNS

POLL_INTERVAL = timedelta(hours=1)

AUDITED_COLUMNS = ("duration_ms", *FEATURE_COLUMNS)


def audit_columns(history: DataFrame) -> DataFrame:
    """Profile each nullable numeric column: null and out-of-range counts, and finite min/max."""
    metrics = []
    for name in AUDITED_COLUMNS:
        metrics += [
            count_if(col(name).isNull()).alias(f"{name}_nulls"),
            count_if(~in_range(name)).alias(f"{name}_bad"),
            F.min(finite_or_null(name)).alias(f"{name}_min"),
            F.max(finite_or_null(name)).alias(f"{name}_max"),
        ]
    # Only tracks with an invalid value need their own group. All valid rows share a null key, so
    # map-side partial aggregation combines them before the shuffle.
    bad_track = when(
        any_of(~in_range(name) for name in AUDITED_COLUMNS), col("track_id")
    )
    groups = history.groupBy(bad_track.alias("bad_track")).agg(*metrics)
    # Append an all-null row so that every audited column is reported, even for an empty history.
    groups = groups.unionByName(
        history.sparkSession.range(1).select(), allowMissingColumns=True
    )

    def get_metric_columns(name: str) -> dict[str, Column]:
        return {
            metric: col(f"{name}_{metric}") for metric in ("nulls", "bad", "min", "max")
        }

    return (
        groups.select(stack_columns("column_name", AUDITED_COLUMNS, get_metric_columns))
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("nulls")).alias("null_rows"),
            zeroifnull(F.sum("bad")).alias("bad_rows"),
            count_if(col("bad") > 0).alias("bad_tracks"),
            F.min("min").alias("min_value"),
            F.max("max").alias("max_value"),
        )
    )


def ingest_lag(
    history: DataFrame, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum ingestion lag per load day."""
    lags = history.select(
        utc_date("upload_timestamp").alias("load_day"),
        (unix_millis("upload_timestamp") - unix_millis("played_at")).alias("lag"),
    )
    totals = lags.groupBy("load_day").agg(
        count("*").alias("plays"),
        F.max("lag").alias("max_lag_ms"),
        count_if(col("lag") > poll_interval // timedelta(milliseconds=1)).alias(
            "late_plays"
        ),
    )
    percentiles = values_at_ranks(
        lags,
        ["load_day"],
        "lag",
        median_lag_ms=lambda n: ceil(n * 50 / 100),
        p95_lag_ms=lambda n: ceil(n * 95 / 100),
    )
    return totals.join(percentiles, "load_day").select(
        "load_day", "plays", "median_lag_ms", "p95_lag_ms", "max_lag_ms", "late_plays"
    )


def load_day_partition_stats(history: DataFrame) -> DataFrame:
    """Compute per-partition statistics for a history table partitioned by load day."""
    batches = history.groupBy("load_day", "user_id", "upload_timestamp").agg(
        count("*").alias("plays"),
        F.min("played_at").alias("earliest"),
        F.max("played_at").alias("latest"),
        count_if(utc_date("played_at") < col("load_day")).alias("from_earlier_days"),
    )
    return batches.groupBy("load_day").agg(
        F.sum("plays").alias("plays"),
        count("*").alias("batches"),
        F.min("earliest").alias("first_played_at"),
        F.max("latest").alias("last_played_at"),
        F.sum("from_earlier_days").alias("earlier_day_plays"),
    )


def play_day_partition_stats(history: DataFrame) -> DataFrame:
    """Compute per-partition statistics for a history table partitioned by play day."""
    return history.groupBy("play_day").agg(
        count("*").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        count_distinct("track_id").alias("tracks"),
        count_if(~has_measures()).alias("plays_without_features"),
        F.max("upload_timestamp").alias("last_upload"),
    )


def listener_growth(history: DataFrame) -> DataFrame:
    """Count each listener's imported and subsequently loaded rows in the history table."""
    return history.groupBy("user_id").agg(
        count_if(col("load_id").isNull()).alias("rows_before"),
        count("load_id").alias("rows_added"),
        count("*").alias("rows_after"),
        F.max("upload_timestamp").alias("last_upload"),
    )


def loaded_files(history: DataFrame) -> DataFrame:
    """Return the row count and play time range of each staged file in the history table."""
    return (
        history.filter(col("file_id").isNotNull())
        .groupBy("file_id", "user_id")
        .agg(
            count("*").alias("rows_loaded"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def with_load_totals(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Add per-track and overall totals for all loads into the history table to ``summary``."""
    added = history.filter(col("load_id").isNotNull())
    by_track = added.groupBy("track_id").agg(count("*").alias("plays_added"))
    totals = {
        "batches_loaded": added.agg(count_distinct("batch_id")).scalar(),
        "rows_loaded": added.agg(count("*")).scalar(),
        "history_rows": history.agg(count("*")).scalar(),
    }
    return (
        summary.join(by_track, "track_id", "left")
        .fillna(0, ["plays_added"])
        .withColumns(totals)
    )
