"""Schemas, partitioning and locations of all warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinledger.schemas import AUDIO_FEATURES, UNIT_INTERVAL_FEATURES
from spinledger.sources.history import History
from spinledger.sources.storage import Place
from spinledger.sources.tables import Table


class TableLayout(NamedTuple):
    """A table's DDL schema and partition columns."""

    columns: str
    partition_by: tuple[str, ...] = ()


_AUDIO_FEATURES_DDL = ", ".join(
    f"{column.name} {column.dataType.simpleString()}" for column in AUDIO_FEATURES
)
_SUMMARY_DDL = (
    "track_id string, times_played bigint, track_name string, artists string, track_url string,"
    " danceability double, energy double, valence double"
)
_SEEN_PLAYS_LAYOUT = TableLayout(
    "user_id bigint, track_id string, played_at timestamp, increment bigint, day date",
    ("day",),
)

HISTORY_PARTITION_COLUMNS = {"history": "play_day", "history_by_load_day": "load_day"}

LAYOUTS = {
    # Published results.
    "summary": TableLayout(_SUMMARY_DDL),
    "ranked_summary": TableLayout(f"rank int, {_SUMMARY_DDL}"),
    "listener_summaries": TableLayout(f"user_id bigint, rank int, {_SUMMARY_DDL}"),
    "weekly_chart": TableLayout(
        "week_start date, rank int, track_id string, times_played bigint, previous_rank bigint,"
        " weeks_on_chart bigint"
    ),
    "recommendations": TableLayout(
        "user_id bigint, rank int, track_id string, score double"
    ),
    "sound_centres": TableLayout(
        "cluster int, "
        + ", ".join(f"{feature} double" for feature in UNIT_INTERVAL_FEATURES)
    ),
    "daily_reach": TableLayout(
        "play_day date, plays bigint, listeners binary, tracks binary"
    ),
    # Landing zone and quarantine tables.
    "landed_files": TableLayout(
        "file_id bigint, user_id bigint, file_name string, written_at timestamp, content string,"
        " year string, month string, day string",
        ("year", "month", "day"),
    ),
    "expired_files": TableLayout(
        "file_id bigint, user_id bigint, landing_path string, written_at timestamp, bytes bigint"
    ),
    "refused_files": TableLayout(
        "file_id bigint, user_id bigint, file_name string, verdict string, records bigint,"
        " unsound_records bigint",
        ("verdict",),
    ),
    "record_quarantine": TableLayout(
        "file_id bigint, user_id bigint, record_no int, record string, reason string",
        ("reason",),
    ),
    "poll_quarantine": TableLayout(
        "batch_id bigint, position int, user_id bigint, fetched_at timestamp, status string,"
        " error_status int, track_id string, raw_played_at string, missing string, week date",
        ("week",),
    ),
    # Incrementally maintained tables.
    "track_features": TableLayout(
        f"track_id string, fetched_at timestamp, {_AUDIO_FEATURES_DDL}"
    ),
    "latest_features": TableLayout(
        "track_id string, response_id bigint, fetched_at timestamp, first_fetched_at timestamp, "
        + _AUDIO_FEATURES_DDL
    ),
    "track_counts": TableLayout(
        "track_id string, plays_before bigint, plays_added bigint, times_played bigint,"
        " first_played_at timestamp, last_played_at timestamp"
    ),
    "listener_cursors": TableLayout(
        "user_id bigint, polls bigint, failed_polls bigint, last_success_at timestamp,"
        " cursor_ms bigint"
    ),
    "hourly_plays": TableLayout("hour_start timestamp, plays bigint, listeners bigint"),
    "sessions": TableLayout(
        "user_id bigint, started_at timestamp, last_played_at timestamp, plays bigint,"
        " last_day date",
        ("last_day",),
    ),
    "paired_plays": TableLayout(
        "batch_id bigint, position int, track_id string, played_at timestamp, response_id bigint,"
        f" {_AUDIO_FEATURES_DDL}, user_id bigint, poll_hour bigint",
        ("poll_hour",),
    ),
    "trending_tracks": TableLayout(
        "window_start date, rank int, track_id string, times_played bigint"
    ),
    # Streaming state persisted across micro-batches.
    "polls_seen": TableLayout(
        "batch_id bigint, user_id bigint, increment bigint, day date", ("day",)
    ),
    "hourly_plays_seen": _SEEN_PLAYS_LAYOUT,
    "session_plays_seen": _SEEN_PLAYS_LAYOUT,
    "pairing_log": TableLayout(
        "batch_id bigint, position int, fetched_at timestamp, track_id string, played_at timestamp,"
        f" response_id bigint, {_AUDIO_FEATURES_DDL}, user_id bigint, hour bigint",
        ("hour",),
    ),
    "session_spans": TableLayout("first_day date, last_day date"),
    "streamed_leaders": TableLayout(f"{_SUMMARY_DDL}, turn int", ("turn",)),
    "daily_track_counts": TableLayout(
        "track_id string, times_played bigint, day date", ("day",)
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Output tables of the jobs, stored under ``root`` unless overridden in ``locations``.

    A table's location can be a path or a catalog name, with format and options; see ``Place.of``.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, Place | str] = field(default_factory=dict)
    format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the location of a table, a CSV zone or the streaming checkpoints."""
        return self._place(name).address

    def read(self, name: str) -> DataFrame:
        """Read a table without modifying it."""
        return self._table(name).read()

    def open(self, name: str) -> Table:
        """Open a table for its single writer, completing any interrupted rewrite."""
        table = self._table(name)
        table.recover()
        return table

    def history(self, name: str = "history") -> History:
        """Open a history table for its single writer."""
        return self.open(name)

    def _place(self, name: str) -> Place:
        return Place.of(
            self.locations.get(name) or f"{self.root.rstrip('/')}/{name}", self.format
        )

    def _table(self, name: str) -> Table:
        location = self._place(name)
        journal_path = (
            self.path(f"{location.address}.catalog.journal")
            if location.in_catalog
            else None
        )
        if name in HISTORY_PARTITION_COLUMNS:
            return History(
                self.spark, location, HISTORY_PARTITION_COLUMNS[name], journal_path
            )
        schema_ddl, partition_by = LAYOUTS[name]
        return Table(
            self.spark,
            location,
            StructType.fromDDL(schema_ddl),
            partition_by,
            journal_path,
        )
