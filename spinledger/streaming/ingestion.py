"""Streaming jobs that ingest plays, files and audio features into the warehouse."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.days import collect_distinct_days
from spinledger.functions.instants import shift_timestamp, time_bucket, utc_date
from spinledger.jobs.ingest import merge_unseen_plays
from spinledger.jobs.loading import load_files_once
from spinledger.jobs.summaries import refresh_summary
from spinledger.operators.joins import filter_new_rows
from spinledger.operators.picking import last_rows
from spinledger.plans import features, plays
from spinledger.plans.cursors import DEFAULT_CURSOR_MS
from spinledger.plans.features import ELEMENT_ORDER, MAX_PAIRING_DELAY
from spinledger.sources.responses import has_failed
from spinledger.sources.scratch import checkpoint
from spinledger.sources.storage import conform_to_schema
from spinledger.sources.warehouse import Warehouse
from spinledger.streaming.increments import idempotency_key, record_seen_keys, start

_HOUR = timedelta(hours=1)


def ingest_history(
    play_responses: DataFrame,
    track_features: Callable[[], DataFrame],
    warehouse: Warehouse,
    interval: str | None = None,
    summarise: bool = False,
) -> StreamingQuery:
    """Append each new play to ``history`` once, enriched with the audio features available so far.

    ``track_features`` is called for every micro-batch. If ``summarise`` is set, ``summary`` is
    also refreshed after each one.
    """

    def merge_batch(responses: DataFrame, _: int, warehouse: Warehouse) -> None:
        merge_unseen_plays(responses, track_features(), warehouse)
        if summarise:
            refresh_summary(warehouse)

    return start(play_responses, warehouse, "ingest_history", merge_batch, interval)


def load_staged_files(
    staged_files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each valid file to ``history`` once and record rejected files in ``refused_files``."""

    def load_batch(files: DataFrame, _: int, warehouse: Warehouse) -> None:
        load_files_once(files, warehouse)

    return start(staged_files, warehouse, "load_staged_files", load_batch, interval)


def listener_cursors(
    play_responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each listener's cursor and poll health metrics in ``listener_cursors``."""
    options = interval, ["listener_cursors", "polls_seen"]
    return start(
        play_responses, warehouse, "listener_cursors", update_listener_cursors, *options
    )


def update_listener_cursors(
    responses: DataFrame, number: int, warehouse: Warehouse
) -> None:
    """Merge polls not seen in earlier micro-batches into ``listener_cursors``."""
    played_ms = when(col("missing") == "", unix_millis("played_at"))
    polls = checkpoint(
        plays.explode_poll_items(responses)
        .groupBy("batch_id", "user_id", utc_date("fetched_at").alias("day"))
        .agg(
            F.max(has_failed().cast("long")).alias("failed_polls"),
            F.max(when(~has_failed(), col("fetched_at"))).alias("last_success_at"),
            greatest(F.max(played_ms), lit(DEFAULT_CURSOR_MS)).alias("cursor_ms"),
        ),
        warehouse.spark,
    )
    seen_polls = record_seen_keys(
        warehouse.open("polls_seen"), polls, number, collect_distinct_days(polls, "day")
    )
    new_polls = filter_new_rows(polls, seen_polls, ["batch_id"]).withColumn(
        "polls", lit(1)
    )

    table = warehouse.open("listener_cursors")
    merged = (
        table.read()
        .union(conform_to_schema(new_polls, table.schema))
        .groupBy("user_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("polls", "failed_polls")],
            *[F.max(name).alias(name) for name in ("last_success_at", "cursor_ms")],
        )
    )
    table.rewrite(merged, idempotency_key(number))


def latest_features(
    feature_responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each track's latest audio features in ``latest_features``."""
    return start(
        feature_responses,
        warehouse,
        "latest_features",
        update_latest_features,
        interval,
    )


def update_latest_features(responses: DataFrame, _: int, warehouse: Warehouse) -> None:
    """Upsert into ``latest_features``. Stale or duplicate responses leave feature values unchanged."""
    table = warehouse.open("latest_features")
    incoming = features.extract_features(responses).withColumn(
        "earliest", col("fetched_at")
    )
    existing = table.read().withColumnRenamed("first_fetched_at", "earliest")
    versions = existing.unionByName(incoming.drop("batch_id"), allowMissingColumns=True)
    first_fetched_at = F.min("earliest").alias("first_fetched_at")
    latest = last_rows(versions, ["track_id"], ELEMENT_ORDER, first_fetched_at)
    table.rewrite(latest)


def pair_plays_with_features(
    play_responses: DataFrame,
    feature_responses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``paired_plays`` by joining each play to the audio features for its poll batch.

    A stream-stream outer join requires a watermark, which drops late rows and delays the newest.
    Instead, each play is written immediately and updated whenever its features arrive.
    """
    play_rows = plays.extract_plays(play_responses).withColumnRenamed(
        "upload_timestamp", "fetched_at"
    )
    feature_rows = features.extract_features(feature_responses)
    combined = play_rows.unionByName(feature_rows, allowMissingColumns=True)
    return start(
        combined, warehouse, "pair_plays_with_features", update_paired_plays, interval
    )


def update_paired_plays(arrivals: DataFrame, _: int, warehouse: Warehouse) -> None:
    """Log incoming plays and audio features, then recompute the join for the affected poll hours."""
    pairing_log = warehouse.open("pairing_log")
    arrivals_with_hour = conform_to_schema(
        arrivals.withColumn("hour", time_bucket("fetched_at", _HOUR)),
        pairing_log.schema,
    )
    arrivals = checkpoint(
        arrivals_with_hour.filter(col("batch_id").isNotNull()), warehouse.spark
    )
    pairing_log.append(arrivals)

    # Features fetched just after an hour boundary can belong to a poll from the previous hour.
    is_play = col("response_id").isNull()
    earliest_poll_hour = when(
        ~is_play, time_bucket(shift_timestamp("fetched_at", -MAX_PAIRING_DELAY), _HOUR)
    )
    affected_hours_expr = array_union(
        collect_set("hour"), collect_set(earliest_poll_hour)
    )
    hours = arrivals.agg(affected_hours_expr).first()[0]
    log_rows = pairing_log.read_partitions(
        (str(hour + offset),) for hour in hours for offset in (0, 1)
    )
    log_rows = checkpoint(log_rows)

    play_rows = log_rows.filter(
        is_play & expr(f"hour IN ({', '.join(map(str, hours)) or 'NULL'})")
    )
    paired = features.join_batch_features(play_rows, log_rows.filter(~is_play))
    warehouse.open("paired_plays").overwrite_partitions(
        paired.withColumn("poll_hour", time_bucket("fetched_at", _HOUR))
    )
