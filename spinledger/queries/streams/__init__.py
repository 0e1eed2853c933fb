"""Entry points that run the streaming jobs on stored tables.

Each function replays its input into a new warehouse in three increments. The stream stops after
each increment and resumes from its checkpoint for the next.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinledger.plans import audits
from spinledger.queries.workspace import open_warehouse, open_warehouse_with_history
from spinledger.schemas import HISTORY_COLUMNS
from spinledger.sources.inputs import Inputs
from spinledger.sources.scratch import scratch_path
from spinledger.streaming import activity, charts, ingestion
from spinledger.streaming.increments import replay_archive


def _replay_as_stream(df: DataFrame, arrival_col: str) -> Iterator[DataFrame]:
    return replay_archive(df, arrival_col, scratch_path(df.sparkSession, "inbox"))


def stream_ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the play responses into the history and return the appended rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse_with_history(inputs)
    for responses in _replay_as_stream(inputs.play_responses, "fetched_at"):
        query = ingestion.ingest_history(
            responses, lambda: inputs.track_features, warehouse
        )
        query.awaitTermination()
    appended_df = warehouse.read("history").filter(col("load_id").isNotNull())
    return appended_df.select("user_id", *HISTORY_COLUMNS)


def stream_load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into an empty history and return load statistics per file."""
    warehouse = open_warehouse(spark)
    for files in _replay_as_stream(Inputs(spark, data_dir).staged_files, "written_at"):
        ingestion.load_staged_files(files, warehouse).awaitTermination()
    return audits.loaded_files(warehouse.read("history"))


def stream_listener_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's cursor and poll health from the responses alone."""
    warehouse = open_warehouse(spark)
    for responses in _replay_as_stream(
        Inputs(spark, data_dir).play_responses, "fetched_at"
    ):
        ingestion.listener_cursors(responses, warehouse).awaitTermination()
    return warehouse.read("listener_cursors")


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's latest audio features and first lookup time."""
    warehouse = open_warehouse(spark)
    for responses in _replay_as_stream(
        Inputs(spark, data_dir).feature_responses, "fetched_at"
    ):
        ingestion.latest_features(responses, warehouse).awaitTermination()
    return warehouse.read("latest_features")


def stream_pair_plays_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetched play to the audio features from the same batch, if they arrived in time."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    play_streams = _replay_as_stream(inputs.play_responses, "fetched_at")
    feature_streams = _replay_as_stream(inputs.feature_responses, "fetched_at")
    for streams in zip(play_streams, feature_streams, strict=True):
        ingestion.pair_plays_with_features(*streams, warehouse).awaitTermination()
    return warehouse.read("paired_plays").drop("user_id", "poll_hour")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per hour of event time."""
    warehouse = open_warehouse(spark)
    for responses in _replay_as_stream(
        Inputs(spark, data_dir).play_responses, "fetched_at"
    ):
        activity.hourly_plays(responses, warehouse).awaitTermination()
    return warehouse.read("hourly_plays")


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the responses, merging them when late-arriving plays fill a gap."""
    warehouse = open_warehouse(spark)
    for responses in _replay_as_stream(
        Inputs(spark, data_dir).play_responses, "fetched_at"
    ):
        activity.sessions(responses, warehouse).awaitTermination()
    return warehouse.read("sessions").drop("last_day")


def stream_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten, updated incrementally as history rows arrive."""
    warehouse = open_warehouse(spark)
    for plays in _replay_as_stream(Inputs(spark, data_dir).history, "upload_timestamp"):
        charts.top_tracks(plays, warehouse).awaitTermination()
    return warehouse.read("summary")


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks for each sliding seven-day window."""
    warehouse = open_warehouse(spark)
    for plays in _replay_as_stream(Inputs(spark, data_dir).history, "upload_timestamp"):
        charts.trending_tracks(plays, warehouse).awaitTermination()
    return warehouse.read("trending_tracks")
