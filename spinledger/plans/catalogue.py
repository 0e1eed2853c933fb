"""Catalogue metadata derived from plays: track renames, re-releases and artist collaborations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    sort_array,
    struct,
)

from spinledger.functions.unicode_text import canonicalize_text
from spinledger.operators.cliques import neighbour_counts
from spinledger.operators.graphs import connected_components
from spinledger.operators.joins import skew_join
from spinledger.operators.ordered import (
    FOLLOWING_ROWS,
    PRECEDING_ROWS,
    running_max,
    running_min,
    running_sum,
    with_running,
)
from spinledger.operators.picking import most_frequent
from spinledger.plans.charts import summarize_tracks
from spinledger.plans.plays import extract_plays
from spinledger.sources.scratch import checkpoint

TITLE_COLUMNS = ("track_name", "artists")


def name_versions(history: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions of each track's title and artists."""
    keys, order_by = ["track_id"], ["valid_from"]
    snapshots = history.groupBy(
        "track_id", col("upload_timestamp").alias("valid_from")
    ).agg(F.max(struct(*TITLE_COLUMNS)).alias("title"))
    previous = running_max(struct("valid_from", "title"), PRECEDING_ROWS)
    changes = (
        with_running(snapshots, keys, order_by, previous=previous)
        .filter(~col("title").eqNullSafe(col("previous.title")))
        .drop("previous")
    )
    versions = with_running(
        changes,
        keys,
        order_by,
        version=running_sum(lit(1)),
        valid_to=running_min(col("valid_from"), FOLLOWING_ROWS),
    )
    return versions.select(
        "track_id", col("version").cast("int"), "title.*", "valid_from", "valid_to"
    )


def song_totals(history: DataFrame) -> DataFrame:
    """Aggregate plays per song.

    Tracks belong to the same song if their earliest title and artists match after normalizing
    case, whitespace and Unicode form.
    """
    tracks = checkpoint(
        summarize_tracks(history, attributes=TITLE_COLUMNS).withColumns(
            {name: canonicalize_text(name) for name in TITLE_COLUMNS}
        )
    )
    songs = tracks.groupBy(*TITLE_COLUMNS).agg(
        most_frequent("track_id", "times_played").alias("lead_track_id"),
        count("*").alias("releases"),
        F.sum("times_played").alias("times_played"),
    )
    track_to_song = skew_join(tracks.drop("times_played"), songs, TITLE_COLUMNS)
    track_listeners = history.select("track_id", "user_id").distinct()
    return (
        skew_join(track_listeners, track_to_song.drop(*TITLE_COLUMNS), ["track_id"])
        .groupBy("lead_track_id", "releases", "times_played")
        .agg(count_distinct("user_id").alias("listeners"))
    )


def collaboration_groups(responses: DataFrame) -> DataFrame:
    """Return each artist's connected component and degree in the graph of shared track credits."""
    names = sort_array(array_distinct(array_compact("artist_names")))
    credits = checkpoint(
        extract_plays(responses).select(names.alias("names")).distinct()
    )

    # Linking each artist on a credit to the first gives the same components as linking all pairs.
    star_edges = credits.select(get("names", 0).alias("a"), explode("names").alias("b"))
    components = connected_components(star_edges).withColumnRenamed("node", "artist")
    artists = checkpoint(
        neighbour_counts(credits.toDF("members"))
        .toDF("artist", "collaborators")
        .join(components, "artist", "left")
        .withColumn("component", coalesce("component", "artist"))
    )
    groups = artists.groupBy("component").agg(
        F.min("artist").alias("group_name"), count("*").alias("group_size")
    )
    return skew_join(artists, groups, ["component"]).select(
        "artist", "group_name", "group_size", "collaborators"
    )
