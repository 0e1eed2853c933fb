"""Ingestion of raw API responses into the play history: the hourly pipeline and its steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinledger.jobs import ingest, task_chain
from spinledger.plans import audits, cursors, drift, features, plays, polls
from spinledger.queries.workspace import (
    resolve_history,
    open_warehouse,
    open_warehouse_with_history,
)
from spinledger.schemas import HISTORY_COLUMNS
from spinledger.sources.inputs import Inputs
from spinledger.sources.scratch import checkpoint


def hourly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Extract, enrich, land and load the new plays, and return the stored top-ten summary."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(
        inputs, warehouse_dir, history=history, summary=summary
    )
    ingest.hourly_run(inputs.play_responses, inputs.feature_responses, warehouse)
    return warehouse.read("summary")


def run_task_chain(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Run extract, load, cleanup and summary as four tasks; return the summary with load totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(
        inputs, warehouse_dir, history=history, summary=summary
    )
    task_chain.run_chain(inputs.play_responses, inputs.feature_responses, warehouse)
    return audits.with_load_totals(warehouse.read("summary"), warehouse.read("history"))


def extract_recent_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Stage the enriched plays after each listener's cursor as CSV, and return them."""
    inputs = Inputs(spark, data_dir, history)
    warehouse = open_warehouse(spark, warehouse_dir)
    history_df = resolve_history(inputs, warehouse)
    staged_df = task_chain.extract(
        inputs.play_responses, inputs.feature_responses, warehouse, history_df
    )
    return staged_df.select(*plays.ITEM_KEY, "user_id", *HISTORY_COLUMNS)


def first_run_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the history from the responses alone and return statistics per play day."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    ingest.backfill_history(inputs.play_responses, inputs.feature_responses, warehouse)
    return audits.play_day_partition_stats(warehouse.read("history"))


def merge_unseen_plays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge fetched plays into the history by key; return new rows with a late-arrival flag."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(inputs, warehouse_dir)
    # Checkpoint first because the merge appends to the running aggregates and may rewrite them.
    latest_before_merge = checkpoint(warehouse.history().tallies().latest_plays())
    load_id = ingest.merge_unseen_plays(
        inputs.play_responses, inputs.track_features, warehouse
    )
    history_df = warehouse.read("history")
    is_new = col("load_id").eqNullSafe(load_id)
    inserted_df = history_df.filter(is_new).select("user_id", *HISTORY_COLUMNS)
    return cursors.with_late_flag(inserted_df, latest_before_merge)


def rejected_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and return items missing a required column. If ``strict``, fail on any."""
    warehouse = open_warehouse(spark, warehouse_dir)
    ingest.validate_responses(Inputs(spark, data_dir).play_responses, warehouse, strict)
    return plays.rejected_items(warehouse.read("poll_quarantine"))


def play_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll response as containing plays, empty, an API error or malformed."""
    return polls.response_status(Inputs(spark, data_dir).play_responses)


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's periods of consecutive poll failures and their recovery times."""
    return polls.outages(Inputs(spark, data_dir).play_responses)


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each field and type appears in the raw responses, to detect schema drift."""
    inputs = Inputs(spark, data_dir)
    return drift.field_drift(inputs.play_responses, inputs.feature_responses)


def flatten_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid items of the play responses into typed rows."""
    return plays.flatten_plays(Inputs(spark, data_dir).play_responses)


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the audio feature responses into typed rows."""
    return features.flatten_features(Inputs(spark, data_dir).feature_responses)


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's size, latest play, file name and date-partitioned landing path."""
    return plays.batch_manifest(Inputs(spark, data_dir).play_responses)


def feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each batch's audio feature request from its distinct track IDs, oldest play first."""
    return plays.build_feature_requests(Inputs(spark, data_dir).play_responses)


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest stored audio features for the tracks in pending batches."""
    inputs = Inputs(spark, data_dir)
    return features.lookup_features(inputs.play_responses, inputs.track_features)


def enrich_plays_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fetched play with the audio features available as of its fetch time."""
    inputs = Inputs(spark, data_dir)
    return features.enrich_as_of(inputs.play_responses, inputs.track_features)


def ingest_cursors(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each listener's cursor: the time after which the next poll should request plays."""
    inputs = Inputs(spark, data_dir, history)
    return cursors.ingest_cursors(inputs.listeners, inputs.history)


def next_play_page(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return the next 50 plays after each listener's cursor, keeping timestamp ties together."""
    inputs = Inputs(spark, data_dir, history)
    return cursors.next_page(inputs.play_responses, inputs.history)


def successive_run_log(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Report what each pending poll loads, drops or skips as its listener's cursor advances."""
    inputs = Inputs(spark, data_dir, history)
    return cursors.run_log(inputs.play_responses, inputs.history)


def full_page_polls(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return the polls that hit the page limit and the listening time each may have missed."""
    inputs = Inputs(spark, data_dir, history)
    return cursors.find_full_page_polls(inputs.play_responses, inputs.history)


def feature_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed audio feature requests and unknown tracks per day."""
    return features.fetch_health(Inputs(spark, data_dir).feature_responses)


def reconcile_fetched_plays(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Count each listener's fetched plays that are loaded, pending or skipped by the cursor."""
    inputs = Inputs(spark, data_dir, history)
    return cursors.reconcile(inputs.play_responses, inputs.history)
