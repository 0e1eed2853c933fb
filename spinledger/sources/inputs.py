"""Readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spinledger import schemas
from spinledger.sources.storage import Place

SCHEMAS = {
    "play_history": schemas.PLAY_HISTORY,
    "play_responses": schemas.PLAY_RESPONSES,
    "feature_responses": schemas.FEATURE_RESPONSES,
    "track_features": schemas.TRACK_FEATURES,
    "staged_files": schemas.STAGED_FILES,
    "listeners": schemas.LISTENERS,
    "held_plays": schemas.HELD_PLAYS,
    "catalogue_tracks": schemas.CATALOGUE_TRACKS,
}


@dataclass(frozen=True)
class Inputs:
    """Input tables under ``folder``, each a file or directory named ``<name>.<format>``.

    ``history_at`` overrides the history location, e.g. to read the table written by the load jobs.
    """

    spark: SparkSession
    folder: str
    history_at: Place | str | None = None
    format: str = "parquet"

    def stream(self, name: str, **options: str) -> DataFrame:
        """Stream files from an input's directory; ``maxBytesPerTrigger`` sizes micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        return reader.load(self._path(name), self.format)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).load(self._path(name), self.format)

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.format}"

    @property
    def history(self) -> DataFrame:
        """One row per loaded play."""
        if not self.history_at:
            return self._read("play_history")
        plays = Place.of(self.history_at).read(self.spark, schemas.PLAY_HISTORY)
        return plays.select(
            *schemas.PLAY_HISTORY.names, *{"play_day"} & set(plays.columns)
        )

    @property
    def play_responses(self) -> DataFrame:
        """One row per poll of a listener's recent plays, with the raw JSON body."""
        return self._read("play_responses")

    @property
    def feature_responses(self) -> DataFrame:
        """One row per audio features request, with the raw JSON body."""
        return self._read("feature_responses")

    @property
    def track_features(self) -> DataFrame:
        """One row per track and audio features lookup."""
        return self._read("track_features")

    @property
    def staged_files(self) -> DataFrame:
        """One row per file pending landing and loading, with its full content."""
        return self._read("staged_files")

    @property
    def listeners(self) -> DataFrame:
        """One row per connected account."""
        return self._read("listeners")

    @property
    def held_plays(self) -> DataFrame:
        """One row per play from an account pending screening, with its time zone."""
        return self._read("held_plays")

    @property
    def catalogue_tracks(self) -> DataFrame:
        """One row per catalogue listing of a track with no plays yet."""
        return self._read("catalogue_tracks")
