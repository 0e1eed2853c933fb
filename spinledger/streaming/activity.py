"""Streaming jobs that maintain hourly counts and sessions, correcting for late-arriving plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add, exists, lit
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.days import date_array, collect_distinct_days, is_in_days
from spinledger.functions.instants import shift_timestamp, utc_date, utc_hour_start
from spinledger.operators.joins import skew_join, filter_new_rows
from spinledger.plans.plays import PLAY_NATURAL_KEY, distinct_plays, extract_plays
from spinledger.plans.sequences import SESSION_GAP, merge_sessions
from spinledger.sources.scratch import checkpoint
from spinledger.sources.tables import day_partitions
from spinledger.sources.warehouse import Warehouse
from spinledger.streaming.increments import idempotency_key, record_seen_keys, start


def _dated_plays(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    plays = distinct_plays(extract_plays(responses))
    return checkpoint(plays.withColumn("day", utc_date("played_at")), warehouse.spark)


def hourly_plays(
    play_responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact play and distinct listener counts per hour in ``hourly_plays``."""
    tables = "hourly_plays", "hourly_plays_seen"
    return start(
        play_responses, warehouse, "hourly_plays", update_hourly_plays, interval, tables
    )


def update_hourly_plays(
    responses: DataFrame, number: int, warehouse: Warehouse
) -> None:
    """Add previously uncounted plays and listeners to each hour's totals."""
    plays = _dated_plays(responses, warehouse)
    seen_log = warehouse.open("hourly_plays_seen")
    seen_plays = record_seen_keys(
        seen_log, plays, number, collect_distinct_days(plays, "day")
    )

    hour_start = utc_hour_start("played_at").alias("hour_start")
    listener_hour_key = ["user_id", "hour_start"]
    new_plays = filter_new_rows(plays, seen_plays, PLAY_NATURAL_KEY)
    listener_hours = plays.select("user_id", hour_start).distinct()
    new_listener_hours = filter_new_rows(
        listener_hours, seen_plays.select("user_id", hour_start), listener_hour_key
    )

    table = warehouse.open("hourly_plays")
    merged = (
        table.read()
        .unionByName(
            new_plays.select(hour_start, lit(1).alias("plays")),
            allowMissingColumns=True,
        )
        .unionByName(
            new_listener_hours.withColumn("listeners", lit(1)), allowMissingColumns=True
        )
        .groupBy("hour_start")
        .agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners"))
    )
    table.rewrite(merged, idempotency_key(number))


def remove_listener_from_hourly_plays(user_id: int, warehouse: Warehouse) -> None:
    """Recompute a listener's active days from the seen-plays log, excluding that listener."""
    seen_log = warehouse.open("hourly_plays_seen")
    is_target_user = col("user_id") == user_id
    if seen_log.exists() and (
        days := collect_distinct_days(seen_log.read().filter(is_target_user), "day")
    ):
        recomputed_counts = (
            distinct_plays(seen_log.read_days(days).filter(~is_target_user))
            .groupBy(utc_hour_start("played_at").alias("hour_start"))
            .agg(
                count("*").alias("plays"), count_distinct("user_id").alias("listeners")
            )
        )
        table = warehouse.open("hourly_plays")
        existing_counts = table.read().withColumn("day", utc_date("hour_start"))
        table.rewrite(
            existing_counts.filter(~is_in_days("day", days))
            .drop("day")
            .unionByName(recomputed_counts)
        )


def sessions(
    play_responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each listener's sessions in ``sessions``, including open sessions."""
    tables = "sessions", "session_plays_seen"
    return start(
        play_responses, warehouse, "sessions", update_sessions, interval, tables
    )


def update_sessions(responses: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Create, extend or merge sessions from new plays, rewriting only changed day partitions."""
    plays = _dated_plays(responses, warehouse)
    days = collect_distinct_days(plays, "day")
    if not days:
        return
    seen_plays = record_seen_keys(
        warehouse.open("session_plays_seen"), plays, number, days
    )
    new_sessions = filter_new_rows(plays, seen_plays, PLAY_NATURAL_KEY).selectExpr(
        "user_id",
        "played_at AS started_at",
        "played_at AS last_played_at",
        "1 AS plays",
    )

    # Sessions are partitioned by their last day, which can be arbitrarily later than an incoming
    # play. An index of session date ranges identifies the partitions to read.
    table = warehouse.open("sessions")
    span_index = warehouse.open("session_spans")
    span_bounds = col("first_day"), date_add("last_day", 1)
    matching_spans = span_index.read().filter(
        exists(date_array(days), lambda day: day.between(*span_bounds))
    )
    listeners = plays.select("user_id").distinct()
    candidate_sessions = table.read_days(
        collect_distinct_days(matching_spans, "last_day")
    )
    existing = skew_join(candidate_sessions, listeners, ["user_id"], "left_semi")
    merged = merge_sessions(existing.drop("last_day").unionByName(new_sessions))
    updated = checkpoint(merged.withColumn("last_day", utc_date("last_played_at")))

    changed_sessions = (
        existing.unionByName(updated)
        .groupBy(*updated.columns)
        .count()
        .filter("count = 1")
    )
    changed_days = collect_distinct_days(changed_sessions, "last_day")
    first_day = utc_date(shift_timestamp("started_at", -SESSION_GAP)).alias("first_day")
    span_index.append_new(
        updated.select(first_day, "last_day").distinct(), span_index.schema.names
    )
    unaffected_sessions = table.read_days(changed_days).join(
        existing, ["user_id", "started_at"], "left_anti"
    )
    replacement_rows = unaffected_sessions.unionByName(
        updated.filter(is_in_days("last_day", changed_days))
    )
    table.rewrite(
        replacement_rows, idempotency_key(number), day_partitions(changed_days)
    )
