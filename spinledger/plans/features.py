"""Audio features: extraction from responses, version selection and play enrichment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from spinledger.functions.instants import to_micros, micros_between, utc_date
from spinledger.functions.measures import has_measures
from spinledger.operators.joins import HotKeys, as_of_join, skew_join
from spinledger.operators.ordered import with_global_rank
from spinledger.operators.picking import last_rows
from spinledger.plans.charts import chart_order, count_plays
from spinledger.plans.plays import ITEM_KEY, extract_plays
from spinledger.schemas import FEATURE_COLUMNS
from spinledger.sources.responses import decode_feature_responses, explode_entries

ELEMENT_ORDER = ("fetched_at", "response_id", "position")

# Maximum number of track ids per audio features request.
REQUEST_SIZE = 50

# Maximum delay between a poll and the response to its audio features request.
MAX_PAIRING_DELAY = timedelta(minutes=10)


def extract_features(responses: DataFrame) -> DataFrame:
    """Return one row per response entry that has a track id, keeping duplicates."""
    entries = explode_entries(decode_feature_responses(responses)).filter(
        "entry.id IS NOT NULL"
    )
    feature_fields = [f"entry.{name}" for name in FEATURE_COLUMNS]
    return entries.selectExpr(
        "batch_id",
        "response_id",
        "position",
        "fetched_at",
        "entry.id AS track_id",
        *feature_fields,
    )


def flatten_features(responses: DataFrame) -> DataFrame:
    """Return one row per response entry that has a track id, deduplicating repeated responses."""
    return extract_features(responses).drop("batch_id").distinct()


def fetch_health(responses: DataFrame) -> DataFrame:
    """Count the failed requests and unknown tracks that cause missing features, per UTC day."""
    outcomes = decode_feature_responses(responses).select(
        "response_id",
        utc_date("fetched_at").alias("fetch_day"),
        "status",
        array_size("entries").alias("entries"),
        array_size(array_compact("entries.id")).alias("known"),
    )
    entry_count = zeroifnull(F.sum("entries"))
    known_count = zeroifnull(F.sum("known"))
    return (
        outcomes.distinct()
        .groupBy("fetch_day")
        .agg(
            count("*").alias("requests"),
            count_if(col("status") == "error").alias("refused"),
            count_if(col("status") == "malformed").alias("malformed"),
            entry_count.alias("entries"),
            (entry_count - known_count).alias("unknown_entries"),
        )
    )


def latest_fetched_features(
    responses: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return each track's latest fetched features, optionally only for the tracks in ``among``."""
    features = extract_features(responses).drop("batch_id")
    if among is not None:
        features = skew_join(
            features, among.select("track_id").distinct(), ["track_id"], "left_semi"
        )
    latest = last_rows(features, ["track_id"], ELEMENT_ORDER)
    return latest.select("track_id", "fetched_at", *FEATURE_COLUMNS)


def latest_features(
    track_features: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS
) -> DataFrame:
    """Return each track's latest feature record. Nulls are never filled from older records."""
    versions = track_features.select("track_id", "fetched_at", *columns)
    return last_rows(versions, ["track_id"], ["fetched_at"])


def latest_non_null_features(track_features: DataFrame) -> DataFrame:
    """Return each track's latest record that has at least one non-null feature."""
    return latest_features(track_features.filter(has_measures()))


def hot_tracks(stored_plays: DataFrame) -> HotKeys:
    """Return the most played tracks as hot keys to salt when enriching ``stored_plays``."""
    return HotKeys.of(stored_plays, ["track_id"], "user_id", "played_at")


def enrich(
    plays: DataFrame, features: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join ``features`` (one row per track) onto plays. Unmatched plays get null features."""
    return skew_join(
        plays, features.select("track_id", *FEATURE_COLUMNS), ["track_id"], hot=hot_keys
    )


def lookup_features(responses: DataFrame, track_features: DataFrame) -> DataFrame:
    """Return the latest stored features for only the tracks that appear in ``responses``."""
    track_ids = extract_plays(responses).select("track_id").distinct()
    return latest_features(track_features).join(track_ids, "track_id", "left_semi")


def enrich_as_of(responses: DataFrame, track_features: DataFrame) -> DataFrame:
    """Enrich each fetched play with the latest features as of its fetch time."""
    columns = [*ITEM_KEY, "track_id", "played_at"]
    plays = extract_plays(responses).select(
        *columns, col("upload_timestamp").alias("fetched_at")
    )
    versions = track_features.select("track_id", "fetched_at", *FEATURE_COLUMNS)
    enriched = as_of_join(
        plays.distinct(), versions.distinct(), ["track_id"], "fetched_at"
    )
    return enriched.select(
        *columns,
        col("version.fetched_at").alias("features_at"),
        *[f"version.{name}" for name in FEATURE_COLUMNS],
    )


def join_batch_features(
    plays: DataFrame, features: DataFrame, max_delay: timedelta = MAX_PAIRING_DELAY
) -> DataFrame:
    """Join each play to the latest features fetched for its batch within ``max_delay`` of the poll.

    Both inputs must have a ``fetched_at`` column and may contain duplicate rows.
    """
    join_keys = ["batch_id", "track_id"]
    polls = plays.select("batch_id", col("fetched_at").alias("polled_at")).distinct()
    on_time = (
        skew_join(features, polls, ["batch_id"], how="inner")
        .filter(
            micros_between("polled_at", "fetched_at").between(0, to_micros(max_delay))
        )
        .select(*join_keys, *ELEMENT_ORDER, *FEATURE_COLUMNS)
    )
    latest = last_rows(on_time, join_keys, ELEMENT_ORDER).select(
        *join_keys, "response_id", *FEATURE_COLUMNS
    )
    items = plays.select(
        *ITEM_KEY, "user_id", "track_id", "played_at", "fetched_at"
    ).distinct()
    return items.join(latest, join_keys, "left")


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two DataFrames with one row per track, recording each row's outcome in ``action``.

    An incoming row replaces an existing one only if it is strictly newer.
    """
    versions = incoming.withColumn("is_stored", lit(False)).unionByName(
        existing.select(*incoming.columns, lit(True).alias("is_stored"))
    )
    merged = last_rows(
        versions,
        ["track_id"],
        ["fetched_at", "is_stored"],
        F.max("is_stored").alias("was_stored"),
    )
    incoming_action = when(col("was_stored"), "updated").otherwise("inserted")
    action = when(col("is_stored"), "kept").otherwise(incoming_action)
    return merged.select(
        "track_id", action.alias("action"), "fetched_at", *FEATURE_COLUMNS
    )


def build_missing_feature_requests(
    history: DataFrame, track_features: DataFrame, request_size: int = REQUEST_SIZE
) -> DataFrame:
    """Build batched requests for played tracks that have no features, most played first."""
    tracks_with_features = (
        track_features.filter(has_measures()).select("track_id").distinct()
    )
    tracks_to_fetch = count_plays(history).join(
        tracks_with_features, "track_id", "left_anti"
    )
    sorted_tracks = sort_array(collect_list(struct("rank", "track_id")))
    return (
        with_global_rank(tracks_to_fetch, chart_order())
        .groupBy(ceil(col("rank") / request_size).alias("request_no"))
        .agg(
            array_join(sorted_tracks["track_id"], ",").alias("track_ids"),
            count("*").alias("track_count"),
            F.sum("times_played").alias("plays"),
        )
    )
