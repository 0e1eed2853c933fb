"""Audio feature analysis of the play history and the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.jobs.summaries import publish_sound_styles
from spinledger.models.sound_estimates import estimate_mood
from spinledger.models.sound_space import sound_map
from spinledger.plans import sketches, sound
from spinledger.queries.workspace import open_warehouse
from spinledger.sources.inputs import Inputs


def listener_sound_profile(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Profile each listener's audio features overall, in their top ten and versus all listeners."""
    return sound.listener_profiles(Inputs(spark, data_dir, history).history)


def mood_trend(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute each listener's seven-day moving averages of valence and energy."""
    return sound.mood_trend(Inputs(spark, data_dir, history).history)


def feature_histograms(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute a ten-bin histogram of each unit-interval feature over all plays."""
    return sound.histograms(Inputs(spark, data_dir, history).history)


def key_mode_mix(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Aggregate plays by musical key and mode, with the median tempo of each group."""
    return sound.key_mode_mix(Inputs(spark, data_dir, history).history)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the continuous features across the catalogue."""
    return sound.correlations(Inputs(spark, data_dir).track_features)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Estimate monthly percentiles of the continuous features for box plots and drift checks."""
    return sketches.monthly_quantiles(Inputs(spark, data_dir, history).history)


def track_sound_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the catalogue into eight sound styles and store the centroids."""
    warehouse = open_warehouse(spark, warehouse_dir)
    return publish_sound_styles(Inputs(spark, data_dir).track_features, warehouse)


def track_sound_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each track's audio features onto two dimensions."""
    return sound_map(Inputs(spark, data_dir).track_features)


def estimate_track_sound(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Estimate each played track's mood features using only its artist and listeners."""
    inputs = Inputs(spark, data_dir, history)
    return estimate_mood(inputs.history, inputs.track_features)
