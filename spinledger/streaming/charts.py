"""Streaming jobs that update charts as history rows arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.days import collect_distinct_days, is_in_days
from spinledger.functions.instants import utc_date
from spinledger.operators.picking import last_rows, top_n_per_key
from spinledger.plans.charts import (
    CHART_SIZE,
    chart_order,
    count_plays,
    summarize_tracks,
)
from spinledger.session import setting
from spinledger.sources.scratch import checkpoint
from spinledger.sources.storage import empty_dataframe
from spinledger.sources.warehouse import Warehouse
from spinledger.streaming.increments import (
    STREAM_ID_PROPERTY,
    CheckpointMismatchError,
    idempotency_key,
    start,
    get_stream_id,
)

WINDOW_DAYS = 7

_ROCKSDB_STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
    "true",
)


def top_tracks(
    history: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the all-time top tracks in ``summary``.

    The state store holds one row per track off-heap, and each micro-batch updates only the tracks
    it contains.
    """
    invalidated_stream_id = warehouse.open("streamed_leaders").read_note("retired")
    if invalidated_stream_id == get_stream_id(warehouse, "top_tracks"):
        raise CheckpointMismatchError(
            "The saved counts hold removed rows. Start with new progress."
        )
    options = interval, ["streamed_leaders"], "update"
    spark = history.sparkSession
    with setting(spark, *_ROCKSDB_STATE_STORE_CONF), setting(
        spark, *_CHANGELOG_CHECKPOINTING_CONF
    ):
        return start(
            summarize_tracks(history), warehouse, "top_tracks", update_leaders, *options
        )


def update_leaders(changed: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Merge changed tracks into the previous top N, which suffices because counts only increase.

    Micro-batches alternate between two partitions, so a retry reads the same previous top N.
    """
    table = warehouse.open("streamed_leaders")
    current_partition = [(str(number % 2),)]
    previous_partition = [(str(1 - number % 2),)]
    # The limit is safe: a previous top track that changed but is cut here ranks below all N rows.
    top_changed = checkpoint(
        changed.orderBy(*chart_order()).limit(CHART_SIZE), warehouse.spark
    )
    candidates = (
        table.read_partitions(previous_partition).drop("turn").unionByName(top_changed)
    )
    latest = last_rows(candidates.coalesce(1), ["track_id"], ["times_played"])
    top_n = latest.orderBy(*chart_order()).limit(CHART_SIZE)
    table.overwrite_partitions(top_n.withColumn("turn", lit(number % 2)))
    warehouse.open("summary").overwrite(table.read_partitions(current_partition))


def invalidate_top_tracks_stream(warehouse: Warehouse) -> None:
    """Clear the stored top tracks and prevent the stream from resuming with stale counts."""
    table = warehouse.open("streamed_leaders")
    if stream_id := table.read_note(STREAM_ID_PROPERTY):
        table.write_note("retired", stream_id)
        table.overwrite(empty_dataframe(warehouse.spark, table.schema))
        table.write_note(STREAM_ID_PROPERTY, "")


def trending_tracks(
    history: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain a chart for each seven-day sliding window in ``trending_tracks``."""
    tables = "trending_tracks", "daily_track_counts"
    return start(
        history, warehouse, "trending_tracks", update_trending_tracks, interval, tables
    )


def update_trending_tracks(rows: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Add a micro-batch to the daily counts and recompute charts only for the affected windows."""
    batch_counts = checkpoint(
        count_plays(rows, utc_date("played_at").alias("day")), warehouse.spark
    )
    days = collect_distinct_days(batch_counts, "day")

    daily_table = warehouse.open("daily_track_counts")
    merged = (
        daily_table.read_days(days)
        .unionByName(batch_counts)
        .groupBy("day", "track_id")
        .agg(_total())
    )
    daily_table.rewrite(merged, idempotency_key(number))

    window_starts = {day - offset for day in days for offset in range(WINDOW_DAYS)}
    is_affected = is_in_days("window_start", window_starts)
    counts = daily_table.read_days(
        start_day + offset
        for start_day in window_starts
        for offset in range(WINDOW_DAYS)
    )
    chart_table = warehouse.open("trending_tracks")
    updated_charts = _window_charts(counts).filter(is_affected)
    chart_table.rewrite(
        chart_table.read().filter(~is_affected).unionByName(updated_charts),
        idempotency_key(number),
    )


def rebuild_trending_tracks(history: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the daily counts and all charts, e.g. after deleting rows from the history."""
    daily_table = warehouse.open("daily_track_counts")
    daily_table.overwrite(count_plays(history, utc_date("played_at").alias("day")))
    warehouse.open("trending_tracks").overwrite(_window_charts(daily_table.read()))


def _total() -> Column:
    return F.sum("times_played").alias("times_played")


def _window_charts(daily_counts: DataFrame) -> DataFrame:
    window_counts = (
        daily_counts.withColumn(
            "offset", explode(sequence(lit(0), lit(WINDOW_DAYS - 1)))
        )
        .withColumn("window_start", date_sub("day", "offset"))
        .groupBy("window_start", "track_id")
        .agg(_total())
    )
    return top_n_per_key(window_counts, ["window_start"], chart_order(), CHART_SIZE)
