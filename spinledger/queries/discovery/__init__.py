"""Similarity and recommendation queries for tracks, listeners, artists and songs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinledger.jobs.summaries import publish_recommendations
from spinledger.models.variants import match_variants
from spinledger.plans import catalogue, flow, similarity
from spinledger.queries.workspace import resolve_history, open_warehouse
from spinledger.sources.inputs import Inputs


def co_listened_tracks(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """For each track, return the ten most often played by the same listener on the same day."""
    return similarity.co_listened(Inputs(spark, data_dir, history).history)


def tracks_like_top_ten(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """For each top-ten track, return the ten most similar catalogue tracks by audio features."""
    inputs = Inputs(spark, data_dir, history)
    return similarity.similar_to_top_tracks(inputs.history, inputs.track_features)


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by audio features for each catalogue track."""
    return similarity.similar_tracks(Inputs(spark, data_dir).track_features)


def approx_similar_listeners(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Find listener pairs whose libraries have a Jaccard similarity of at least 0.5."""
    return similarity.similar_listeners(Inputs(spark, data_dir, history).history)


def track_flow_rank(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute each track's PageRank over the track transition graph."""
    return flow.flow_rank(Inputs(spark, data_dir, history).history)


def track_radio(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Build a 20-track radio playlist for each top-ten track from the track transition graph."""
    return flow.build_track_radio(Inputs(spark, data_dir, history).history)


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of artists linked by shared track credits."""
    return catalogue.collaboration_groups(Inputs(spark, data_dir).play_responses)


def match_track_variants(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Map each track to its song, linking remasters, live versions, edits and spelling variants."""
    inputs = Inputs(spark, data_dir, history)
    return match_variants(inputs.history, inputs.track_features)


def match_catalogue_variants(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Map tracks to songs like ``match_track_variants``, including unplayed catalogue tracks."""
    inputs = Inputs(spark, data_dir, history)
    return match_variants(
        inputs.history, inputs.track_features, inputs.catalogue_tracks
    )


def track_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    learn_before: datetime = datetime(2024, 10, 15, tzinfo=timezone.utc),
    history: str | None = None,
) -> DataFrame:
    """Train on plays before ``learn_before``; store and return ten unplayed tracks per listener."""
    warehouse = open_warehouse(spark, warehouse_dir)
    plays = resolve_history(Inputs(spark, data_dir, history), warehouse)
    publish_recommendations(
        plays.filter(col("played_at") < lit(learn_before)), warehouse
    )
    return warehouse.read("recommendations")
