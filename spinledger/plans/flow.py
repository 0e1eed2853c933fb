"""PageRank scores and recommendations from the track-to-track transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from spinledger.operators.graphs import (
    page_rank,
    personalized_page_rank,
    build_transition_matrix,
)
from spinledger.operators.picking import top_n_per_key
from spinledger.plans.charts import CHART_SIZE, most_played
from spinledger.plans.sequences import consecutive_play_pairs

# Damping factor: the fraction of a track's score propagated along its edges in each iteration.
DAMPING = 0.85


def _build_track_transition_matrix(history: DataFrame) -> DataFrame:
    edges = (
        consecutive_play_pairs(history)
        .filter(col("from_track_id") != col("to_track_id"))
        .groupBy("from_track_id", "to_track_id")
        .count()
        .toDF("node", "target", "weight")
    )
    return build_transition_matrix(
        history.select(col("track_id").alias("node")).distinct(), edges, DAMPING
    )


def flow_rank(history: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each track's PageRank in the transition graph. The scores sum to 1."""
    return page_rank(_build_track_transition_matrix(history), iterations).toDF(
        "track_id", "score"
    )


def build_track_radio(
    history: DataFrame,
    num_seeds: int = CHART_SIZE,
    tracks_per_seed: int = 20,
    iterations: int = 10,
) -> DataFrame:
    """Recommend tracks using personalized PageRank, seeded from each of the most played tracks."""
    seed_ids = [row.track_id for row in most_played(history, num_seeds).collect()]
    scores = personalized_page_rank(
        seed_ids, _build_track_transition_matrix(history), iterations
    ).filter("node != source")
    return (
        top_n_per_key(scores, ["source"], [desc("score"), "node"], tracks_per_seed)
        .select("source", "rank", "node", "score")
        .toDF("source_track_id", "rank", "track_id", "score")
    )
