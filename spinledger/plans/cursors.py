"""Ingestion cursors: per-listener high-water marks for loading plays incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    least,
    lit,
    size,
    struct,
    unix_millis,
    when,
)

from spinledger.operators.joins import find_existing_keys, skew_join, filter_new_rows
from spinledger.operators.ordered import PRECEDING_ROWS, running_max, with_running
from spinledger.operators.picking import top_n_per_key
from spinledger.plans import plays as play_plans
from spinledger.plans.plays import FETCH_ORDER, PLAY_NATURAL_KEY
from spinledger.plans.polls import POLL_ORDER
from spinledger.sources.scratch import checkpoint

# Initial cursor for a listener with no history: 2024-08-02T00:00:00.010Z.
DEFAULT_CURSOR_MS = 1722556800010

# Maximum number of plays the music service returns per poll.
PAGE_SIZE = 50


def latest_plays(history: DataFrame) -> DataFrame:
    """Return each listener's most recent play time as ``latest_played_at``."""
    return history.groupBy("user_id").agg(F.max("played_at").alias("latest_played_at"))


def _cursor(default_ms: int) -> Column:
    return coalesce(unix_millis("latest_played_at"), lit(default_ms))


def _is_after_cursor() -> Column:
    return unix_millis("played_at") > col("cursor_ms")


def _with_cursor(df: DataFrame, history: DataFrame, default_ms: int) -> DataFrame:
    joined = skew_join(df, latest_plays(history), ["user_id"])
    return joined.withColumn("cursor_ms", _cursor(default_ms)).drop("latest_played_at")


def ingest_cursors(
    listeners: DataFrame, history: DataFrame, default_ms: int = DEFAULT_CURSOR_MS
) -> DataFrame:
    """Return the cursor for every listener who is connected or has history."""
    combined = history.select("user_id", "played_at").unionByName(
        listeners.select("user_id"), allowMissingColumns=True
    )
    return latest_plays(combined).withColumn("cursor_ms", _cursor(default_ms))


def after_cursor(
    plays: DataFrame, history: DataFrame, default_ms: int = DEFAULT_CURSOR_MS
) -> DataFrame:
    """Filter to plays strictly after their listener's cursor, at millisecond precision."""
    with_cursor = _with_cursor(plays, history, default_ms)
    return with_cursor.filter(_is_after_cursor()).select(*plays.columns)


def with_late_flag(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``is_late``, true for plays at or before the listener's latest play in ``history``."""
    joined = skew_join(plays, latest_plays(history), ["user_id"])
    is_late = coalesce(col("played_at") <= col("latest_played_at"), lit(False))
    return joined.select(*plays.columns, is_late.alias("is_late"))


def next_page(
    responses: DataFrame,
    history: DataFrame,
    page_size: int = PAGE_SIZE,
    default_ms: int = DEFAULT_CURSOR_MS,
) -> DataFrame:
    """Return a page of each listener's oldest plays after their cursor.

    Plays with the same timestamp stay on one page, because the cursor advances past all of them.
    """
    columns = ["user_id", "unique_id", "track_id", "played_at"]
    fetched = play_plans.extract_plays(responses).select(*columns, *FETCH_ORDER)
    plays = checkpoint(play_plans.deduplicate_plays(fetched).select(*columns))
    pending = after_cursor(plays, history, default_ms)
    return top_n_per_key(
        pending, ["user_id"], ["played_at"], page_size, "place", keep_ties=True
    )


def _polls_with_cursors(
    responses: DataFrame, history: DataFrame, default_ms: int
) -> DataFrame:
    """Return each poll with the ``times`` of its valid items and the cursor it would start from.

    That cursor is the latest play time across the history and all earlier polls, so the polls do
    not have to be replayed sequentially.
    """
    item = struct("position", unix_millis("played_at").alias("ms"))
    valid_item = when(col("missing") == "", item)
    polls = (
        play_plans.explode_poll_items(responses).groupBy("user_id", *POLL_ORDER)
        # The collected set is bounded by the size of a single response.
        .agg(
            collect_set(valid_item)["ms"].alias("times"),
            F.max("position").alias("item_count"),
        )
    )
    previous_max_ms = running_max(array_max("times"), PRECEDING_ROWS)
    runs = with_running(polls, ["user_id"], POLL_ORDER, fetched_ms=previous_max_ms)
    with_cursor = _with_cursor(runs, history, default_ms)
    return with_cursor.withColumn(
        "cursor_before_ms", greatest("cursor_ms", "fetched_ms")
    )


def run_log(
    responses: DataFrame, history: DataFrame, default_ms: int = DEFAULT_CURSOR_MS
) -> DataFrame:
    """Report what each poll would load and drop if a backlog were processed sequentially."""
    cursor_before = col("cursor_before_ms")
    latest_play_ms = array_max("times")
    new_items = size(F.filter("times", lambda ms: ms > cursor_before)).cast("long")
    return _polls_with_cursors(responses, history, default_ms).select(
        "batch_id",
        "user_id",
        cursor_before,
        new_items.alias("new_items"),
        (size("times") - new_items).alias("stale_items"),
        greatest(cursor_before, latest_play_ms).alias("cursor_after_ms"),
        when(latest_play_ms > cursor_before, "loaded")
        .otherwise("skipped")
        .alias("outcome"),
    )


def find_full_page_polls(
    responses: DataFrame,
    history: DataFrame,
    page_size: int = PAGE_SIZE,
    default_ms: int = DEFAULT_CURSOR_MS,
) -> DataFrame:
    """Find polls that returned a full page, with the time gap that truncation may have left.

    A poll requests only one page. ``uncovered_ms`` is the gap from the cursor to the page's oldest
    play. It is 0 if that play is at or before the cursor, and null if the page has no valid items.
    """
    oldest_play_ms = array_min("times")
    uncovered_ms = oldest_play_ms - least(oldest_play_ms, "cursor_before_ms")
    full_polls = _polls_with_cursors(responses, history, default_ms).filter(
        col("item_count") >= page_size
    )
    return full_polls.select(
        "batch_id",
        "user_id",
        "fetched_at",
        "item_count",
        "cursor_before_ms",
        oldest_play_ms.alias("oldest_play_ms"),
        uncovered_ms.alias("uncovered_ms"),
    )


def reconcile(
    responses: DataFrame, history: DataFrame, default_ms: int = DEFAULT_CURSOR_MS
) -> DataFrame:
    """Count each listener's fetched plays as loaded, pending, or lost (skipped by the cursor)."""
    fetched = checkpoint(play_plans.distinct_plays(play_plans.extract_plays(responses)))
    existing_keys = find_existing_keys(fetched, history, PLAY_NATURAL_KEY).withColumn(
        "stored", lit(True)
    )
    with_cursor = _with_cursor(fetched, history, default_ms)
    joined = with_cursor.join(existing_keys, list(PLAY_NATURAL_KEY), "left")
    is_loaded = col("stored").isNotNull()
    is_lost = ~is_loaded & ~_is_after_cursor()
    return joined.groupBy("user_id").agg(
        count("*").alias("fetched"),
        count_if(is_loaded).alias("loaded"),
        count_if(~is_loaded & _is_after_cursor()).alias("pending"),
        count_if(is_lost).alias("lost"),
        F.min(when(is_lost, col("played_at"))).alias("oldest_lost_at"),
    )


def rollback_effects(
    history: DataFrame, is_removed: Column, default_ms: int = DEFAULT_CURSOR_MS
) -> DataFrame:
    """Report how deleting rows matching ``is_removed`` affects each listener's history and cursor.

    A play is deleted if none of its rows remain. It is refetchable if it falls after the new
    cursor, since polling will request it again. Otherwise it counts towards ``stranded_plays``.
    """

    def compute_cursor(played_at: Column) -> Column:
        return coalesce(unix_millis(F.max(played_at)), lit(default_ms))

    listener_stats = history.groupBy("user_id").agg(
        count_if(~is_removed).alias("rows_kept"),
        count_if(is_removed).alias("rows_removed"),
        compute_cursor(col("played_at")).alias("cursor_before_ms"),
        compute_cursor(when(~is_removed, col("played_at"))).alias("cursor_after_ms"),
    )
    listener_stats = checkpoint(listener_stats)
    affected_plays = checkpoint(play_plans.distinct_plays(history.filter(is_removed)))
    deleted_plays = filter_new_rows(
        affected_plays, history.filter(~is_removed), PLAY_NATURAL_KEY
    )
    is_refetchable = unix_millis("played_at") > col("cursor_after_ms")
    conditions = {
        "refetchable_plays": is_refetchable,
        "stranded_plays": ~is_refetchable,
    }
    deleted_counts = (
        skew_join(deleted_plays, listener_stats, ["user_id"])
        .groupBy("user_id")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return listener_stats.join(deleted_counts, "user_id", "left").fillna(
        0, list(conditions)
    )
