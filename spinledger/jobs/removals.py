"""Jobs that delete warehouse rows: listener erasure and rollback of bad loads.

Both jobs are safe to rerun after an interruption. Streaming queries on the warehouse must be caught
up and stopped first.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from spinledger.jobs import interchange, maintenance, summaries
from spinledger.jobs.ingest import finish_stopped_load
from spinledger.operators.joins import skew_join
from spinledger.plans import cursors
from spinledger.sources.files import Location
from spinledger.sources.scratch import checkpoint, scratch_path, scratch_scope
from spinledger.sources.warehouse import HISTORY_PARTITION_COLUMNS, LAYOUTS, Warehouse
from spinledger.streaming import activity
from spinledger.streaming import charts as live_charts

# Marker stored with the history table. It is set from the first delete until all derived tables
# have been rebuilt.
_PENDING_REBUILD = "uncorrected"

# Rebuild function for each shared table derived from the history.
_REBUILDERS = {
    "ranked_summary": summaries.publish_ranked_summary,
    "listener_summaries": summaries.publish_listener_summaries,
    "weekly_chart": summaries.publish_weekly_chart,
    "recommendations": summaries.publish_recommendations,
    "daily_reach": summaries.publish_daily_reach,
    "track_counts": lambda _, warehouse: maintenance.recount_tracks(warehouse),
    "trending_tracks": live_charts.rebuild_trending_tracks,
}


@scratch_scope()
def erase_listener(user_id: int, warehouse: Warehouse) -> None:
    """Delete a listener from every table and CSV folder, and rebuild the shared tables.

    Shared tables are rebuilt from the warehouse history, and journal copies of rows left by
    interrupted rewrites are cleared. The caller is responsible for purging the source data and the
    checkpoint of the top-ten stream, which can no longer be resumed. Erasing an unknown or already
    erased listener is a no-op.
    """
    is_target_user = col("user_id") == user_id
    # Listener summaries are independent, so an up-to-date table only needs this listener deleted.
    skip_tables = (
        ["listener_summaries"]
        if summaries.listener_summaries_are_current(warehouse)
        else []
    )
    _remove_from_history(is_target_user, warehouse)
    activity.remove_listener_from_hourly_plays(user_id, warehouse)
    tables = [*map(warehouse.open, LAYOUTS), *interchange.csv_tables(warehouse)]
    for table in tables:
        if "user_id" in table.schema.names and table.exists():
            table.remove_rows(is_target_user)
    _rebuild_shared_tables(warehouse, skip_tables)

    histories = [
        history
        for history in map(warehouse.history, HISTORY_PARTITION_COLUMNS)
        if history.exists()
    ]
    for table in [*tables, *histories, *(history.tallies() for history in histories)]:
        table.blank_journal()


def roll_back_loads(
    since: datetime, warehouse: Warehouse, report_dir: str | None = None
) -> DataFrame:
    """Delete rows fetched at or after ``since``, and roll back cursors, counts and charts.

    Returns a per-listener impact report; see ``cursors.rollback_effects``. The report is written to
    ``report_dir`` before any rows are deleted, so it is still available to a resumed run. Landed
    files are retained so that plays that will never be polled again can be reloaded from them.
    """
    spark = warehouse.spark
    should_roll_back = col("upload_timestamp") >= lit(since)
    report = Location(spark, report_dir or scratch_path(spark, "rollback"))
    with scratch_scope(spark):
        finish_stopped_load(warehouse)
        effects = checkpoint(
            cursors.rollback_effects(warehouse.history().read(), should_roll_back)
        )
        if not (report / "_SUCCESS").exists():
            effects.write.parquet(report.path)
        _rewind_stream_cursors(effects.filter("rows_removed > 0"), warehouse)
        _remove_from_history(should_roll_back, warehouse)
        _rebuild_shared_tables(warehouse)
        if not summaries.summary_is_current(warehouse):
            summaries.refresh_summary(warehouse)
    return spark.read.schema(effects.schema).parquet(report.path)


def _remove_from_history(condition: Column, warehouse: Warehouse) -> None:
    history = warehouse.history()
    history.remove_rows(
        condition, lambda: history.write_note(_PENDING_REBUILD, "rows were removed")
    )
    for table in map(warehouse.history, HISTORY_PARTITION_COLUMNS.keys() - {"history"}):
        if table.exists():
            table.remove_rows(condition)


def _rebuild_shared_tables(
    warehouse: Warehouse, skip_tables: Collection[str] = ()
) -> None:
    history = warehouse.history()
    if history.read_note(_PENDING_REBUILD):
        for name, rebuild in _REBUILDERS.items():
            # An interrupted rebuild may leave no data behind, so set the marker before starting.
            table = warehouse.open(name)
            if (table.exists() and name not in skip_tables) or table.read_note(
                _PENDING_REBUILD
            ):
                table.write_note(_PENDING_REBUILD, "being rebuilt")
                rebuild(history.read(), warehouse)
                table.write_note(_PENDING_REBUILD, "")
        if warehouse.open("listener_summaries").exists():
            summaries.mark_listener_summaries_current(warehouse)
        live_charts.invalidate_top_tracks_stream(warehouse)
        summaries.refresh_summary(warehouse)
        history.write_note(_PENDING_REBUILD, "")


def _rewind_stream_cursors(effects: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse.open("listener_cursors")
    if table.exists() and not effects.isEmpty():
        joined = skew_join(table.read(), effects, ["user_id"])
        table.rewrite(
            joined.withColumn("cursor_ms", least("cursor_ms", "cursor_after_ms"))
        )
