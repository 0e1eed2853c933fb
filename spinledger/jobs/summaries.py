"""Jobs that publish the serving tables read by dashboards and apps."""

from pyspark.sql import DataFrame

from spinledger.models.recommendations import recommend
from spinledger.models.sound_space import fit_style_clusters, nearest_cluster
from spinledger.plans import charts, sketches
from spinledger.plans.sound import build_feature_vectors
from spinledger.sources.scratch import scratch_scope
from spinledger.sources.warehouse import Warehouse


def publish_summary(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``summary`` with the most played tracks in ``history``."""
    warehouse.open("summary").overwrite(charts.top_tracks(history))


def refresh_summary(warehouse: Warehouse) -> None:
    """Rebuild ``summary`` from the warehouse history and record the source revision.

    Play counts are pre-aggregated, so only the days on which the top tracks were first played are
    scanned.
    """
    history = warehouse.history()
    summary = warehouse.open("summary")
    summary.overwrite(
        charts.summarize_top_tracks(history.tallies().track_totals(), history.read_days)
    )
    summary.mark_derived_from(history.revision())


def summary_is_current(warehouse: Warehouse) -> bool:
    """Return whether ``summary`` exists and both it and the history are unchanged since refresh."""
    summary = warehouse.open("summary")
    return summary.exists() and summary.is_derived_from(warehouse.history().revision())


def publish_ranked_summary(
    history: DataFrame, warehouse: Warehouse, max_files: int = 2
) -> None:
    """Overwrite ``ranked_summary``, coalesced so that a dashboard can fetch all files at once."""
    ranked = charts.ranked_top_tracks(history)
    warehouse.open("ranked_summary").overwrite(ranked.coalesce(max_files))


def publish_listener_summaries(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``listener_summaries`` with each listener's most played tracks."""
    warehouse.open("listener_summaries").overwrite(charts.listener_top_tracks(history))


def mark_listener_summaries_current(warehouse: Warehouse) -> None:
    """Mark ``listener_summaries`` as derived from the current revision of the stored history."""
    warehouse.open("listener_summaries").mark_derived_from(
        warehouse.history().revision()
    )


def listener_summaries_are_current(warehouse: Warehouse) -> bool:
    """Return whether both the table and the history are unchanged since it was marked current."""
    return warehouse.open("listener_summaries").is_derived_from(
        warehouse.history().revision()
    )


@scratch_scope()
def publish_weekly_chart(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``weekly_chart`` with each week's most played tracks."""
    warehouse.open("weekly_chart").overwrite(charts.weekly_chart(history))


@scratch_scope()
def publish_recommendations(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``recommendations`` with recommendations computed from ``history``."""
    warehouse.open("recommendations").overwrite(recommend(history))


def publish_daily_reach(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``daily_reach`` with daily sketches that can be merged over any date range."""
    warehouse.open("daily_reach").overwrite(sketches.daily_reach(history))


def publish_sound_styles(track_features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit the style clusters, overwrite ``sound_centres``, and return each track's style."""
    styles, centroids = fit_style_clusters(track_features)
    table = warehouse.open("sound_centres")
    rows = [(style, *centroid) for style, centroid in sorted(centroids.items())]
    table.overwrite(warehouse.spark.createDataFrame(rows, table.schema).repartition(1))
    return styles


def assign_sound_styles(track_features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign new tracks a ``cluster`` using the eight stored centroids, without refitting."""
    centroids = {row[0]: row[1:] for row in warehouse.read("sound_centres").collect()}
    return build_feature_vectors(track_features).select(
        "track_id", nearest_cluster(centroids).alias("cluster")
    )
