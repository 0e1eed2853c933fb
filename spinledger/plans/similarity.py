"""Similarity search for tracks and listeners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, collect_list, explode, struct

from spinledger.functions.instants import PACIFIC, local_date
from spinledger.operators.minhash import find_similar_sets
from spinledger.operators.neighbours import nearest_neighbours
from spinledger.operators.overlaps import top_similar_items
from spinledger.operators.picking import top_n_per_key
from spinledger.plans.charts import CHART_SIZE, most_played
from spinledger.plans.sound import build_feature_vectors
from spinledger.schemas import MOOD_FEATURES, UNIT_INTERVAL_FEATURES


def co_listened(
    history: DataFrame, count: int = 10, min_shared_days: int = 2, zone: str = PACIFIC
) -> DataFrame:
    """Find each track's exact top matches by co-occurrence for the same listener and day."""
    daily_plays = history.select(
        "user_id",
        local_date("played_at", zone).alias("day"),
        col("track_id").alias("item"),
    )
    return (
        top_similar_items(daily_plays, ["user_id", "day"], count, min_shared_days)
        .select("item", "rank", "partner", "shared", "similarity")
        .toDF("track_id", "rank", "other_track_id", "shared_days", "similarity")
    )


def similar_to_top_tracks(
    history: DataFrame,
    track_features: DataFrame,
    num_top_tracks: int = CHART_SIZE,
    count: int = 10,
) -> DataFrame:
    """Find the most played tracks' exact nearest neighbours by mood features, in thousandths."""
    vectors = build_feature_vectors(track_features, MOOD_FEATURES).select(
        "track_id",
        *[F.round(col(c) * 1000).cast("long").alias(c) for c in MOOD_FEATURES],
    )
    # Both the broadcast and the collected list are bounded by ``num_top_tracks``.
    query_vectors = vectors.join(
        broadcast(most_played(history, num_top_tracks)), "track_id", "left_semi"
    )
    candidate_pairs = vectors.withColumn(
        "sources", query_vectors.agg(collect_list(struct(*vectors.columns))).scalar()
    ).withColumn("source", explode("sources"))

    differences = [col(name) - col(f"source.{name}") for name in MOOD_FEATURES]
    distances = candidate_pairs.select(
        "source.track_id",
        col("track_id").alias("similar_track_id"),
        sum(difference * difference for difference in differences).alias(
            "squared_distance"
        ),
    ).filter(col("track_id") != col("similar_track_id"))
    nearest = top_n_per_key(
        distances, ["track_id"], ["squared_distance", "similar_track_id"], count
    )
    return nearest.select("track_id", "rank", "similar_track_id", "squared_distance")


def similar_tracks(track_features: DataFrame, count: int = 5) -> DataFrame:
    """Find approximate nearest neighbours by audio features for every track in the catalogue."""
    vectors = build_feature_vectors(track_features).select(
        col("track_id").alias("id"), array(*UNIT_INTERVAL_FEATURES).alias("point")
    )
    neighbours = nearest_neighbours(vectors, count)
    return neighbours.toDF("track_id", "rank", "similar_track_id", "distance")


def similar_listeners(
    history: DataFrame, min_similarity: float = 0.5, min_tracks: int = 10
) -> DataFrame:
    """Find pairs of listeners with similar track sets, such as duplicate accounts."""
    listener_tracks = history.select(
        col("user_id").alias("owner"), col("track_id").alias("element")
    )
    pairs = find_similar_sets(listener_tracks, min_similarity, min_tracks)
    return pairs.toDF("user_a", "user_b", "shared_tracks", "similarity")
