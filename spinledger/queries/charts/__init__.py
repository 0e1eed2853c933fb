"""Exact and approximate rankings of the most played tracks, songs and artists."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.jobs import summaries
from spinledger.models import fair_chart
from spinledger.plans import catalogue, charts, sketches
from spinledger.queries.workspace import resolve_history, open_warehouse
from spinledger.sources.inputs import Inputs


def top_tracks_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Overwrite and return the summary table of the ten most played tracks."""
    warehouse = open_warehouse(spark, warehouse_dir, summary=summary)
    plays = resolve_history(Inputs(spark, data_dir, history), warehouse)
    summaries.publish_summary(plays, warehouse)
    return warehouse.read("summary")


def top_tracks_ranked(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Overwrite and return the ranked top ten. The rows match ``ranked_top_tracks_sql``."""
    warehouse = open_warehouse(spark, warehouse_dir)
    plays = resolve_history(Inputs(spark, data_dir, history), warehouse)
    summaries.publish_ranked_summary(plays, warehouse)
    return warehouse.read("ranked_summary")


def listener_top_tracks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Overwrite and return the table of each listener's top ten tracks."""
    warehouse = open_warehouse(spark, warehouse_dir)
    plays = resolve_history(Inputs(spark, data_dir, history), warehouse)
    summaries.publish_listener_summaries(plays, warehouse)
    if not (history or warehouse.history().needs_import()):
        summaries.mark_listener_summaries_current(warehouse)
    return warehouse.read("listener_summaries")


def top_track_feature_chart(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return chart rows with the danceability, energy and valence of the top ten tracks."""
    plays = Inputs(spark, data_dir, history).history
    return charts.feature_chart(charts.ranked_top_tracks(plays))


def top_ten_by_load_day(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return the all-time top ten as of the end of each load day."""
    return charts.top_tracks_by_load_day(Inputs(spark, data_dir, history).history)


def weekly_chart(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each week's top ten with the previous week's rank and weeks on the chart."""
    return charts.weekly_chart(Inputs(spark, data_dir, history).history)


def listener_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's ten most played artists."""
    return charts.listener_top_artists(Inputs(spark, data_dir).play_responses)


def track_play_shares(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each track's play count, rank, share of plays and cumulative share."""
    return charts.play_shares(Inputs(spark, data_dir, history).history)


def song_totals_across_releases(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Count plays and listeners per song across all track IDs it was released under."""
    return catalogue.song_totals(Inputs(spark, data_dir, history).history)


def fair_top_songs(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return the top ten songs after deduplicating plays and excluding anomalous accounts."""
    inputs = Inputs(spark, data_dir, history)
    return fair_chart.fair_top_songs(
        inputs.history, inputs.listeners, inputs.track_features
    )


def track_name_versions(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return the versions of each track's title and artists with their validity intervals."""
    return catalogue.name_versions(Inputs(spark, data_dir, history).history)


def approx_top_tracks(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Use a sketch to find heavy hitters: tracks with roughly 0.2% or more of all plays."""
    return sketches.heavy_hitter_tracks(Inputs(spark, data_dir, history).history)


def approx_track_audience(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Estimate the number of distinct listeners per track."""
    return sketches.track_audience(Inputs(spark, data_dir, history).history)


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Store daily sketches and estimate distinct listeners and tracks per rolling 28-day window."""
    warehouse = open_warehouse(spark, warehouse_dir)
    plays = resolve_history(Inputs(spark, data_dir, history), warehouse)
    summaries.publish_daily_reach(plays, warehouse)
    return sketches.rolling_reach(warehouse.read("daily_reach"))
