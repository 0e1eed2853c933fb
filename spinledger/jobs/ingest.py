"""Ingest plays from raw responses into the history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, unix_millis

from spinledger.functions.instants import PACIFIC, local_date, local_week
from spinledger.jobs.interchange import read_dated_csv, write_dated_csv
from spinledger.jobs.summaries import refresh_summary, summary_is_current
from spinledger.plans import cursors, features, plays
from spinledger.plans.cursors import DEFAULT_CURSOR_MS
from spinledger.sources.history import History, new_load_id
from spinledger.sources.scratch import checkpoint, scratch_scope
from spinledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Marker stored alongside the history that holds the id of the load being appended.
PENDING_LOAD = "open_load"


class InvalidPlaysError(ValueError):
    """Raised in strict mode when items are missing a required column."""


def validate_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    keep_failures: bool = True,
) -> DataFrame:
    """Parse responses once, quarantine bad records, and return valid plays, duplicates included.

    Invalid items are appended idempotently to ``poll_quarantine``, as are failed responses if
    ``keep_failures`` is set. With ``strict``, an invalid item then raises ``InvalidPlaysError``.
    """
    items = checkpoint(plays.explode_poll_items(responses), warehouse.spark)
    quarantined = plays.build_quarantine_rows(
        items if keep_failures else items.filter(isnotnull("position"))
    )
    with_week = quarantined.withColumn("week", local_week("fetched_at", "UTC"))
    warehouse.open("poll_quarantine").append_new(with_week, plays.ITEM_KEY)
    if strict and (rejected_count := plays.rejected_items(quarantined).count()):
        raise InvalidPlaysError(
            f"{rejected_count} items are listed in {warehouse.path('poll_quarantine')}."
        )
    return plays.filter_valid_plays(items).drop("artist_names")


def _filter_new_plays(fetched: DataFrame, history: History) -> DataFrame:
    return history.lacking(checkpoint(plays.deduplicate_plays(fetched)))


@scratch_scope()
def hourly_run(
    play_responses: DataFrame,
    feature_responses: DataFrame,
    warehouse: Warehouse,
    default_cursor_ms: int = DEFAULT_CURSOR_MS,
    zone: str = PACIFIC,
) -> str | None:
    """Extract the plays after each cursor, land and load them, and refresh the summary.

    Returns the load id. If there are no new plays, nothing is landed or loaded and the summary is
    only refreshed if missing or stale. Any interrupted earlier load is always completed.
    """
    history = warehouse.history()
    finish_stopped_load(warehouse)
    fetched = validate_responses(play_responses, warehouse)
    batch_days = fetched.groupBy("batch_id").agg(
        local_date(F.max("played_at"), zone).alias("landing_day")
    )
    recent = cursors.after_cursor(
        fetched, history.tallies().latest_plays(), default_cursor_ms
    )
    new_plays = checkpoint(
        _filter_new_plays(recent, history).join(batch_days, "batch_id")
    )

    load_id = None
    if count := new_plays.count():
        load_id = new_load_id()
        landing_dir = f"{warehouse.path('landing')}/{load_id}"
        audio_features = features.latest_fetched_features(
            feature_responses, among=new_plays
        )
        write_dated_csv(features.enrich(new_plays, audio_features), landing_dir)
        history.write_note(PENDING_LOAD, load_id)
        history.add(
            read_dated_csv(warehouse.spark, landing_dir), load_id, same_plays=new_plays
        )
        history.write_note(PENDING_LOAD, "")
    log.info("The hourly run loaded %d plays.", count)
    if not summary_is_current(warehouse):
        refresh_summary(warehouse)
    return load_id


def finish_stopped_load(warehouse: Warehouse) -> None:
    """Complete an interrupted load, which may have advanced cursors past the missing plays."""
    history = warehouse.history()
    if load_id := history.read_note(PENDING_LOAD):
        history.tallies(recount=True)
        landed = read_dated_csv(
            warehouse.spark, f"{warehouse.path('landing')}/{load_id}"
        )
        history.add(history.lacking(checkpoint(landed)), load_id)
        history.write_note(PENDING_LOAD, "")


@scratch_scope()
def backfill_history(
    play_responses: DataFrame,
    feature_responses: DataFrame,
    warehouse: Warehouse,
    default_cursor_ms: int = DEFAULT_CURSOR_MS,
) -> str:
    """Build the history and its initial summary from all responses; return the load id.

    Every listener starts at the default cursor, and only new keys are appended, so an interrupted
    backfill can be rerun without leaving gaps.
    """
    history = warehouse.history()
    load_id = new_load_id()
    fetched = validate_responses(play_responses, warehouse)
    new_plays = _filter_new_plays(
        fetched.filter(unix_millis("played_at") > default_cursor_ms), history
    )
    audio_features = features.latest_fetched_features(feature_responses)
    history.add(
        features.enrich(new_plays, audio_features, features.hot_tracks(fetched)),
        load_id,
        new_plays,
    )
    refresh_summary(warehouse)
    return load_id


@scratch_scope()
def merge_unseen_plays(
    play_responses: DataFrame, track_features: DataFrame, warehouse: Warehouse
) -> str:
    """Append plays whose key is not in the history, regardless of age; return the load id."""
    history = warehouse.history()
    load_id = new_load_id()
    fetched = validate_responses(play_responses, warehouse)
    new_plays = _filter_new_plays(fetched, history)
    if history.exists():
        # Reused for skew detection, counting and writing, so checkpoint to scan the history once.
        new_plays = checkpoint(new_plays)
    audio_features = features.latest_features(track_features)
    history.add(
        features.enrich(new_plays, audio_features, features.hot_tracks(new_plays)),
        load_id,
        new_plays,
    )
    return load_id
