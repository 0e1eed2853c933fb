"""Land staged CSV files and load them into the history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinledger.jobs.summaries import refresh_summary
from spinledger.operators.picking import first_rows
from spinledger.plans import staging
from spinledger.plans.staging import RECORD_KEY, RETENTION
from spinledger.sources.history import PLAY_KEY, new_load_id
from spinledger.sources.scratch import checkpoint, scratch_scope
from spinledger.sources.warehouse import Warehouse


def write_landed_files(staged_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the dated CSV files partitioned by year, month and day, and return the stored rows.

    Each file becomes a row of ``landed_files`` keyed by its id. Files with the same name cannot
    overwrite each other, reruns are idempotent, and a day's small files become a few large ones.
    """
    landable = staging.with_landing_folders(staged_files)
    landed = warehouse.open("landed_files")
    landed.append_new(landable, ["file_id"])
    return landed.read().join(landable, ["file_id", *landed.partition_by], "left_semi")


def validate_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse files once, list rejects in ``refused_files``, and return the valid files' plays."""
    records = checkpoint(staging.validate_records(files), warehouse.spark)
    rejected_files = staging.file_validation_results(records).filter(
        col("verdict") != "ok"
    )
    warehouse.open("refused_files").append_new(rejected_files, ["file_id"])
    return staging.loadable_plays(records)


@scratch_scope()
def upload_and_load(staged_files: DataFrame, warehouse: Warehouse) -> str:
    """Land staged files and append their records without deduplicating; return the load id."""
    landed = write_landed_files(staged_files, warehouse).select(*staged_files.columns)
    skipped_files = staged_files.filter(~staging.is_landable())
    load_id = new_load_id()
    warehouse.history().add(
        validate_files(landed.union(skipped_files), warehouse), load_id
    )
    return load_id


@scratch_scope()
def load_files_once(staged_files: DataFrame, warehouse: Warehouse) -> None:
    """Append each record of the valid files exactly once, even after a partial load."""
    history = warehouse.history()
    records = validate_files(staged_files, warehouse)
    history.add(history.lacking(records, RECORD_KEY), new_load_id())


@scratch_scope()
def append_unseen_plays(
    staged_files: DataFrame, warehouse: Warehouse, last_file_id: int | None = None
) -> None:
    """Append staged plays whose key is not in the history, optionally up to ``last_file_id``.

    Plays are deduplicated across all files first, so the point at which a load stops does not
    affect the final contents of the history.
    """
    history = warehouse.history()
    records = validate_files(staged_files, warehouse)
    deduped = first_rows(records, PLAY_KEY, ["upload_timestamp", *RECORD_KEY])
    if last_file_id is not None:
        deduped = deduped.filter(col("file_id") <= last_file_id)
    history.add(history.lacking(checkpoint(deduped)), new_load_id())


def resume_load(staged_files: DataFrame, warehouse: Warehouse) -> None:
    """Resume a load interrupted at any point, even between the last append and summary refresh."""
    append_unseen_plays(staged_files, warehouse)
    refresh_summary(warehouse)


def recover_valid_records(staged_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the recoverable records, and write the rest to ``record_quarantine``."""
    records = checkpoint(staging.salvage_records(staged_files))
    is_rejected = col("reason").isNotNull()
    warehouse.open("record_quarantine").append_new(
        records.filter(is_rejected), RECORD_KEY
    )
    return records.filter(~is_rejected).drop("reason", "record")


def apply_retention(
    staged_files: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """List files past the retention period in ``expired_files``, and return totals per folder.

    No files are deleted here. The storage owner is responsible for deleting the listed files.
    """
    ages = staging.file_ages(staged_files, as_of, retention)
    warehouse.open("expired_files").overwrite(ages.filter("is_expired"))
    return staging.retention_by_folder(ages)
