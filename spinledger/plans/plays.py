"""Parse recently played poll responses into play records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    isnull,
    sort_array,
    struct,
    when,
)

from spinledger.functions import labels
from spinledger.functions.basics import concat_matching_names
from spinledger.functions.instants import (
    PACIFIC,
    format_local_timestamp,
    parse_timestamp,
)
from spinledger.operators.picking import first_rows
from spinledger.operators.shaping import with_materialized_columns
from spinledger.schemas import PLAY_COLUMNS
from spinledger.sources.history import PLAY_KEY
from spinledger.sources.responses import (
    decode_play_responses,
    has_failed,
    explode_entries,
)

ITEM_KEY = ("batch_id", "position")
FETCH_ORDER = ("upload_timestamp", "batch_id", "position")

# The natural key identifies a play regardless of timestamp format; load order breaks ties.
PLAY_NATURAL_KEY = ("user_id", "played_at", "track_id")
LOAD_ORDER = ("upload_timestamp", "unique_id")


def explode_poll_items(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per item, listing null required columns in ``missing``.

    A response without items yields one row with a null position. Duplicate responses are kept,
    since most callers deduplicate them in an aggregation that they already need.
    """
    field_paths = {
        "track_id": "entry.track.id",
        "track_name": "entry.track.name",
        "artist_names": "entry.track.artists.name",
        "raw_played_at": "entry.played_at",
        "duration_ms": "entry.track.duration_ms",
        "track_url": "entry.track.external_urls.web",
    }
    entries = explode_entries(decode_play_responses(responses))
    items = entries.withColumns(
        {name: col(path) for name, path in field_paths.items()}
    ).drop("entry")
    null_checks = {
        "track_id": isnull("track_id"),
        "track_name": isnull("track_name"),
        "artists": isnull("artist_names"),
        "played_at": isnull("played_at"),
    }
    parsed_items = with_materialized_columns(
        items, played_at=parse_timestamp("raw_played_at")
    )
    return parsed_items.withColumn("missing", concat_matching_names(null_checks))


def filter_valid_plays(items: DataFrame) -> DataFrame:
    """Return valid ``explode_poll_items`` rows as plays, with ``artist_names`` and batch position."""
    derived_cols = {
        "artists": labels.artist_credit("artist_names"),
        "track_duration": labels.track_duration("duration_ms"),
        "upload_timestamp": col("fetched_at"),
        "unique_id": labels.play_key("track_id", "raw_played_at"),
    }
    valid_plays = items.filter(col("missing") == "").withColumns(derived_cols)
    return valid_plays.select(*ITEM_KEY, "user_id", *PLAY_COLUMNS, "artist_names")


def build_quarantine_rows(items: DataFrame) -> DataFrame:
    """Return deduplicated quarantine rows: invalid items, and failed responses at position 0."""
    is_item = col("position").isNotNull()
    return (
        items.filter(has_failed() | (is_item & (col("missing") != "")))
        .withColumn("missing", when(is_item, col("missing")))
        .fillna(0, ["position"])
        .dropDuplicates(list(ITEM_KEY))
    )


def rejected_items(quarantine: DataFrame) -> DataFrame:
    """Return the invalid items from ``build_quarantine_rows`` with their missing column names."""
    items = quarantine.filter(col("position") > 0)
    return items.select(*ITEM_KEY, "user_id", "track_id", "raw_played_at", "missing")


def extract_plays(responses: DataFrame) -> DataFrame:
    """Extract valid plays from responses without deduplicating."""
    return filter_valid_plays(explode_poll_items(responses))


def flatten_plays(responses: DataFrame) -> DataFrame:
    """Return one row per valid item, deduplicating responses but keeping duplicate plays."""
    return extract_plays(responses).drop("artist_names").distinct()


def deduplicate_plays(plays: DataFrame, keys: Sequence[str] = PLAY_KEY) -> DataFrame:
    """Deduplicate plays by ``keys``, keeping the earliest fetched row."""
    return first_rows(plays, keys, FETCH_ORDER)


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Return the distinct natural keys of plays: listener, timestamp and track."""
    return plays.select(*PLAY_NATURAL_KEY).distinct()


def batch_manifest(responses: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Return the play count, latest play time and derived file name and path per batch with plays."""
    return (
        extract_plays(responses)
        .groupBy("batch_id", "user_id")
        .agg(
            count_distinct("position").alias("plays"),
            F.max("played_at").alias("latest_played_at"),
        )
        .withColumn("latest_pacific", format_local_timestamp("latest_played_at", zone))
        .withColumn("file_name", labels.batch_file_name("latest_played_at", zone))
        .withColumn("landing_path", labels.landing_path("file_name"))
    )


def build_feature_requests(responses: DataFrame) -> DataFrame:
    """Build a comma-separated string of distinct track ids per batch, oldest play first."""
    tracks = (
        extract_plays(responses)
        .groupBy("batch_id", "track_id")
        .agg(F.min("played_at").alias("played_at"))
    )
    # The collected list is bounded by the size of a single response.
    sorted_tracks = sort_array(collect_list(struct("played_at", "track_id")))
    return tracks.groupBy("batch_id").agg(
        array_join(sorted_tracks["track_id"], ",").alias("track_ids"),
        count("*").alias("track_count"),
    )
