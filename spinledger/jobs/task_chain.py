"""The hourly pipeline as four tasks for an external scheduler, sharing only the warehouse.

Extract stages plays, load lands and appends them, cleanup moves loaded extracts out of staging, and
summary refreshes the top ten. Every task is safe to retry, alone or as part of the pipeline.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.instants import PACIFIC, local_date
from spinledger.jobs.ingest import validate_responses
from spinledger.jobs.interchange import (
    EXTRACT_RECORD,
    complete_folders,
    read_extract,
    write_extract,
)
from spinledger.jobs.summaries import refresh_summary, summary_is_current
from spinledger.plans import cursors, features
from spinledger.plans.cursors import DEFAULT_CURSOR_MS
from spinledger.plans.plays import ITEM_KEY
from spinledger.sources.files import Location
from spinledger.sources.history import new_load_id
from spinledger.sources.scratch import checkpoint, scratch_scope
from spinledger.sources.storage import empty_dataframe
from spinledger.sources.warehouse import Warehouse


@scratch_scope()
def extract(
    play_responses: DataFrame,
    feature_responses: DataFrame,
    warehouse: Warehouse,
    history: DataFrame | None = None,
    default_cursor_ms: int = DEFAULT_CURSOR_MS,
    zone: str = PACIFIC,
) -> DataFrame:
    """Stage the enriched plays after each listener's cursor as CSV, and return the staged rows.

    Cursors come from the stored history unless ``history`` is given. Each batch is written to a new
    ``staging`` folder, newest play first, partitioned by the local date of its latest play. Invalid
    items are quarantined, and nothing is written for empty or failed responses.
    """
    history = (
        warehouse.history().tallies().latest_plays() if history is None else history
    )
    valid_plays = validate_responses(play_responses, warehouse, keep_failures=False)
    landing_day = local_date(
        F.max("played_at").over(Window.partitionBy("batch_id")), zone
    )
    new_plays = cursors.after_cursor(valid_plays, history, default_cursor_ms).distinct()
    if (new_plays := checkpoint(new_plays)).isEmpty():
        return empty_dataframe(warehouse.spark, EXTRACT_RECORD)

    enriched = features.enrich(
        new_plays, features.latest_fetched_features(feature_responses, among=new_plays)
    )
    staging_path = f"{warehouse.path('staging')}/{new_load_id()}"
    write_extract(enriched.withColumn("landing_day", landing_day), staging_path)
    return read_extract(warehouse.spark, staging_path)


@scratch_scope()
def load(warehouse: Warehouse) -> list[str]:
    """Copy pending extracts to the landing zone, append them to the history and return load ids.

    Repeated plays within or across batches are not deduplicated, but each batch item is appended
    exactly once, even if a load was interrupted or the batch was extracted twice.
    """
    history = warehouse.history()
    spark = warehouse.spark
    landing_path = warehouse.path("landed_extracts")
    pending_ids = [
        name
        for name in _list_staged_folders(warehouse)
        if not history.read_note(f"loads/{name}")
    ]
    for load_id in pending_ids:
        records = checkpoint(
            read_extract(spark, f"{warehouse.path('staging')}/{load_id}")
        )
        if not complete_folders(spark, landing_path, f"{load_id}-*"):
            write_extract(records, f"{landing_path}/{load_id}-{uuid4().hex[:8]}")
        history.add(
            checkpoint(history.lacking(records, [*ITEM_KEY, "unique_id"])), load_id
        )
        history.write_note(f"loads/{load_id}", "complete")
    return pending_ids


def clean_up(warehouse: Warehouse) -> None:
    """Move successfully loaded extracts out of ``staging``.

    They are archived in ``spent_extracts``, where a storage lifecycle rule can expire them.
    """
    history = warehouse.history()
    for name in _list_staged_folders(warehouse):
        if history.read_note(f"loads/{name}"):
            staged_dir = Location(
                warehouse.spark, f"{warehouse.path('staging')}/{name}"
            )
            staged_dir.move_into(warehouse.path("spent_extracts"))


def run_chain(
    play_responses: DataFrame, feature_responses: DataFrame, warehouse: Warehouse
) -> None:
    """Run the four tasks in order, skipping downstream tasks that have nothing to do."""
    extract(play_responses, feature_responses, warehouse)
    if _list_staged_folders(warehouse):
        load(warehouse)
        clean_up(warehouse)
    if not summary_is_current(warehouse):
        refresh_summary(warehouse)


def _list_staged_folders(warehouse: Warehouse) -> list[str]:
    return complete_folders(warehouse.spark, warehouse.path("staging"))
