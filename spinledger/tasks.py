"""Standalone tasks on an existing warehouse, run by a scheduler or manually.

``history`` and ``summary`` override those tables' default locations under ``warehouse_dir``. Each
accepts a path, optionally with format and options, or a catalog name. See ``Place.of``.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from spinledger.jobs import backlog, removals, summaries, task_chain
from spinledger.queries.workspace import open_warehouse
from spinledger.sources.inputs import Inputs


def import_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str, history: str | None = None
) -> None:
    """Bootstrap a warehouse from an existing play history."""
    warehouse = open_warehouse(spark, warehouse_dir, history=history)
    warehouse.history().import_plays(Inputs(spark, data_dir).history)


def extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str, history: str | None = None
) -> None:
    """Stage plays newer than the stored history's cursors as dated CSV files."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir, history=history)
    task_chain.extract(inputs.play_responses, inputs.feature_responses, warehouse)


def load(spark: SparkSession, warehouse_dir: str, history: str | None = None) -> None:
    """Write staged extracts to the landing zone and append them to the history."""
    task_chain.load(open_warehouse(spark, warehouse_dir, history=history))


def clean_up(
    spark: SparkSession, warehouse_dir: str, history: str | None = None
) -> None:
    """Remove successfully loaded extracts from staging."""
    task_chain.clean_up(open_warehouse(spark, warehouse_dir, history=history))


def summarise(
    spark: SparkSession,
    warehouse_dir: str,
    history: str | None = None,
    summary: str | None = None,
) -> None:
    """Refresh the top-ten summary from the stored history, unless it is already up to date."""
    warehouse = open_warehouse(spark, warehouse_dir, history=history, summary=summary)
    if not summaries.summary_is_current(warehouse):
        summaries.refresh_summary(warehouse)


def load_folders(
    spark: SparkSession,
    warehouse_dir: str,
    plays_dir: str | None = None,
    features_dir: str | None = None,
    csv_dir: str | None = None,
    history: str | None = None,
    summary: str | None = None,
) -> None:
    """Load directories of raw JSON responses and CSVs, deduplicate plays and refresh the summary."""
    warehouse = open_warehouse(spark, warehouse_dir, history=history, summary=summary)
    backlog.load_folders(warehouse, plays_dir, features_dir, csv_dir)


def erase(
    spark: SparkSession,
    warehouse_dir: str,
    user_id: int,
    history: str | None = None,
    summary: str | None = None,
) -> None:
    """Delete all of a listener's data from the warehouse and update the charts."""
    warehouse = open_warehouse(spark, warehouse_dir, history=history, summary=summary)
    removals.erase_listener(user_id, warehouse)


def roll_back(
    spark: SparkSession,
    warehouse_dir: str,
    since: datetime,
    report_dir: str,
    history: str | None = None,
    summary: str | None = None,
) -> None:
    """Roll back loads from ``since`` onwards and write a per-listener report to a new directory."""
    warehouse = open_warehouse(spark, warehouse_dir, history=history, summary=summary)
    removals.roll_back_loads(since, warehouse, report_dir)


TASKS = (
    import_history,
    extract,
    load,
    clean_up,
    summarise,
    load_folders,
    erase,
    roll_back,
)
