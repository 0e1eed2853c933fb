"""History table maintenance: partitioning, export, backfills, incremental counts and audits."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinledger.jobs import interchange, loading, maintenance, removals, summaries
from spinledger.operators.picking import most_frequent
from spinledger.plans import audits, charts, features, stores
from spinledger.queries.workspace import (
    resolve_history,
    open_warehouse,
    open_warehouse_with_history,
)
from spinledger.schemas import HISTORY_COLUMNS, FEATURE_COLUMNS
from spinledger.sources.history import new_load_id
from spinledger.sources.inputs import Inputs
from spinledger.sources.scratch import checkpoint
from spinledger.streaming.increments import split_by_time

HISTORY_VIEW = "listening_history"


def export_history_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Export the history as date-partitioned CSV with headers, then read it back."""
    warehouse = open_warehouse(spark, warehouse_dir)
    path = f"{warehouse.path('exports')}/{new_load_id()}"
    interchange.export_history(
        resolve_history(Inputs(spark, data_dir, history), warehouse), path
    )
    return interchange.read_dated_csv(spark, path)


def history_by_load_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the history partitioned by load day and return statistics per partition."""
    table = "history_by_load_day"
    warehouse = open_warehouse_with_history(
        Inputs(spark, data_dir), warehouse_dir, table
    )
    return audits.load_day_partition_stats(warehouse.read(table))


def history_range_sql(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first: date = date(2024, 10, 28),
    last: date = date(2024, 11, 3),
) -> DataFrame:
    """Register the ``listening_history`` view and return track totals for a Pacific date range."""
    warehouse = open_warehouse_with_history(Inputs(spark, data_dir), warehouse_dir)
    warehouse.read("history").createOrReplaceTempView(HISTORY_VIEW)
    return charts.track_totals_sql(spark, HISTORY_VIEW, first, last)


def compact_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate, rewrite and return the stored history."""
    warehouse = open_warehouse_with_history(Inputs(spark, data_dir), warehouse_dir)
    maintenance.compact_history(warehouse)
    return warehouse.read("history").select("user_id", *HISTORY_COLUMNS, "copies")


def backfill_missing_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return the stored rows that were loaded without audio features."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(inputs, warehouse_dir)
    updated_df = maintenance.backfill_missing_features(inputs.track_features, warehouse)
    return updated_df.select(
        "user_id", "unique_id", "upload_timestamp", "track_id", *FEATURE_COLUMNS
    )


def upsert_track_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the feature responses into one row per track and return each track's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    maintenance.import_track_features(inputs.track_features, warehouse)
    return maintenance.upsert_track_features(inputs.feature_responses, warehouse)


def refresh_track_counts(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 11, 1, tzinfo=timezone.utc),
    history: str | None = None,
) -> DataFrame:
    """Build track counts from rows loaded before ``since``, then merge the rest incrementally."""
    plays = Inputs(spark, data_dir, history).history
    warehouse = open_warehouse(spark)
    is_before_cutoff = col("upload_timestamp") < lit(since)
    maintenance.start_track_counts(plays.filter(is_before_cutoff), warehouse)
    for batch_id, batch_df in enumerate(
        split_by_time(plays.filter(~is_before_cutoff), "upload_timestamp")
    ):
        maintenance.add_to_track_counts(batch_df, str(batch_id), warehouse)
    return warehouse.read("track_counts")


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 10, 28, tzinfo=timezone.utc),
) -> DataFrame:
    """Dry-run a rollback of loads from ``since`` onward in a new warehouse; report per listener."""
    return removals.roll_back_loads(
        since, open_warehouse_with_history(Inputs(spark, data_dir))
    )


def erase_listener(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Dry-run the erasure of a listener (the most active by default) in a new warehouse."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(inputs)
    plays = inputs.history
    loading.write_landed_files(inputs.staged_files, warehouse)
    maintenance.start_track_counts(plays, warehouse)
    summaries.publish_summary(plays, warehouse)
    summaries.publish_weekly_chart(plays, warehouse)
    summaries.publish_listener_summaries(plays, warehouse)
    summaries.mark_listener_summaries_current(warehouse)

    counts_before = checkpoint(stores.count_store_contents(warehouse.read))
    if user_id is None:
        user_id = (
            plays.groupBy("user_id")
            .count()
            .agg(most_frequent("user_id", "count"))
            .first()[0]
        )
    if user_id is not None:
        removals.erase_listener(user_id, warehouse)
    return stores.compare_store_contents(
        counts_before, stores.count_store_contents(warehouse.read)
    )


def missing_feature_requests(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Batch played tracks missing audio features into requests of 50 IDs, most played first."""
    inputs = Inputs(spark, data_dir, history)
    return features.build_missing_feature_requests(
        inputs.history, inputs.track_features
    )


def history_column_audit(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Report missing and out-of-range values in each optional numeric column of the history."""
    return audits.audit_columns(Inputs(spark, data_dir, history).history)


def ingest_lag_by_day(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Report the lag between play time and fetch time per load day."""
    return audits.ingest_lag(Inputs(spark, data_dir, history).history)
