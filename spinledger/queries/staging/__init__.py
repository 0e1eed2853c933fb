"""Staged CSV processing: validation, landing, history loads, record recovery and retention."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from spinledger.jobs import loading
from spinledger.plans import audits, staging
from spinledger.queries.workspace import open_warehouse, open_warehouse_with_history
from spinledger.schemas import HISTORY_COLUMNS
from spinledger.sources.inputs import Inputs


def staged_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged file's validation result and rejection reason, if any."""
    records = staging.validate_records(Inputs(spark, data_dir).staged_files)
    return staging.file_validation_results(records).drop("user_id", "file_name")


def land_staged_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the staged CSV files to the landing zone by date and return their destinations."""
    files = Inputs(spark, data_dir).staged_files
    landed_files = loading.write_landed_files(
        files, open_warehouse(spark, warehouse_dir)
    )
    return staging.landing_report(files, landed_files)


def upload_and_load_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land the staged files, append the valid ones to the history, and return the new rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(inputs, warehouse_dir)
    load_id = loading.upload_and_load(inputs.staged_files, warehouse)
    return (
        warehouse.history()
        .loaded_by(load_id)
        .select("file_id", "user_id", *HISTORY_COLUMNS)
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load half of the staged files, stop, and resume; return history growth per listener."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(inputs, warehouse_dir)
    files = inputs.staged_files
    median_file_id = files.agg(percentile_approx("file_id", 0.5)).first()[0]
    loading.append_unseen_plays(files, warehouse, last_file_id=median_file_id)
    loading.resume_load(files, warehouse)
    return audits.listener_growth(warehouse.read("history"))


def salvage_staged_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the records recoverable by matching columns by name, and quarantine the rest."""
    files = Inputs(spark, data_dir).staged_files
    return loading.recover_valid_records(
        files, open_warehouse(spark, warehouse_dir)
    ).drop("record_no")


def landing_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = datetime(2024, 12, 2, tzinfo=timezone.utc),
    max_age_days: int = staging.RETENTION.days,
) -> DataFrame:
    """List expired landing files and report retained and expired files per date partition."""
    files = Inputs(spark, data_dir).staged_files
    warehouse = open_warehouse(spark, warehouse_dir)
    return loading.apply_retention(
        files, warehouse, as_of, timedelta(days=max_age_days)
    )
