"""Table maintenance jobs. Every job here is safe to interrupt and rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from spinledger.functions.days import collect_distinct_days, is_in_days
from spinledger.functions.measures import has_measures
from spinledger.operators.picking import first_rows
from spinledger.plans import features
from spinledger.plans.plays import LOAD_ORDER, PLAY_NATURAL_KEY
from spinledger.schemas import FEATURE_COLUMNS
from spinledger.sources.scratch import checkpoint
from spinledger.sources.warehouse import Warehouse


def compact_history(warehouse: Warehouse) -> None:
    """Deduplicate plays, keeping the first loaded row and recording the row count in ``copies``.

    All duplicates of a play share a day partition, so only partitions with rows added since the
    last compaction are rewritten.
    """
    history = warehouse.history()
    stored = history.read()
    if days := collect_distinct_days(stored.filter(col("copies").isNull()), "play_day"):
        total_copies = F.sum(coalesce("copies", lit(1))).alias("all_copies")
        deduped = first_rows(
            history.read_days(days), PLAY_NATURAL_KEY, LOAD_ORDER, total_copies
        )
        history.rewrite(deduped.withColumn("copies", col("all_copies")))


def backfill_missing_features(
    track_features: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Backfill audio features for history rows that have none, and return the updated rows.

    Only rows without features are joined, and only day partitions with updates are rewritten.
    """
    history = warehouse.history()
    stored = history.read()
    unenriched = stored.filter(~has_measures()).drop(*FEATURE_COLUMNS)
    joined = checkpoint(
        features.enrich(unenriched, features.latest_non_null_features(track_features))
    )
    backfilled = joined.filter(has_measures())
    if days := collect_distinct_days(backfilled, "play_day"):
        updated_history = stored.filter(has_measures()).unionByName(joined)
        history.rewrite(updated_history.filter(is_in_days("play_day", days)))
    return backfilled


def import_track_features(track_features: DataFrame, warehouse: Warehouse) -> None:
    """Seed the ``track_features`` table with each track's latest lookup. Applied only once."""
    table = warehouse.open("track_features")
    table.rewrite(
        features.upsert(table.read(), features.latest_features(track_features)),
        change="import",
    )


def upsert_track_features(
    feature_responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert responses into the ``track_features`` table; return its rows with their ``action``."""
    table = warehouse.open("track_features")
    merged = checkpoint(
        features.upsert(
            table.read(), features.latest_fetched_features(feature_responses)
        )
    )
    table.rewrite(merged)
    return merged


def start_track_counts(history: DataFrame, warehouse: Warehouse) -> None:
    """Initialise ``track_counts`` with a full count, the baseline for incremental updates."""
    _merge_counts(history, warehouse, "start", counted_as="plays_before")


def add_to_track_counts(
    new_plays: DataFrame, increment_id: str, warehouse: Warehouse
) -> None:
    """Add newly loaded plays to ``track_counts``. Each ``increment_id`` is applied only once."""
    _merge_counts(
        new_plays, warehouse, f"increment-{increment_id}", counted_as="plays_added"
    )


def recount_tracks(warehouse: Warehouse) -> None:
    """Overwrite ``track_counts`` with a full recount, for example after deleting history rows.

    The counts come from the history's aggregates, so they share one scan with the summary.
    """
    totals = warehouse.history().tallies().track_counts()
    count_columns = {"plays_before": col("times_played"), "plays_added": lit(0)}
    warehouse.open("track_counts").overwrite(totals.withColumns(count_columns))


def _merge_counts(
    plays: DataFrame, warehouse: Warehouse, change_id: str, counted_as: str
) -> None:
    table = warehouse.open("track_counts")
    table.rewrite(_add_play_counts(table.read(), plays, counted_as), change_id)


def _add_play_counts(
    track_counts: DataFrame, plays: DataFrame, counted_as: str
) -> DataFrame:
    increments = plays.select(
        "track_id",
        lit(1).alias(counted_as),
        lit(1).alias("times_played"),
        col("played_at").alias("first_played_at"),
        col("played_at").alias("last_played_at"),
    )
    count_columns = ("plays_before", "plays_added", "times_played")
    return (
        track_counts.unionByName(increments, allowMissingColumns=True)
        .groupBy("track_id")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            F.min("first_played_at").alias("first_played_at"),
            F.max("last_played_at").alias("last_played_at"),
        )
    )
