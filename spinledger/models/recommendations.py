"""Recommend unheard tracks using cohort-based collaborative filtering.

Tracks are bucketed into grid cells by audio features. The listeners who favour a cell form a cohort
(the ``circle`` column), which ranks every track its members play, from any cell. A track's score
for a listener is its highest membership-weighted reach across their cohorts. The cost scales with
library size: listeners are never compared pairwise or against the whole catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from spinledger.functions.measures import in_range
from spinledger.operators.joins import skew_join
from spinledger.operators.ordered import with_global_rank
from spinledger.operators.picking import top_n_per_key
from spinledger.sources.scratch import checkpoint

# Each feature is bucketed as low, medium or high, giving 243 cells. This also bounds the size of
# the tables with one row per cohort, which are broadcast.
CELL_MEASURES = (
    "danceability",
    "energy",
    "valence",
    "acousticness",
    "instrumentalness",
)
LEVELS = 3

# Every listener is also in a low-weight global cohort that ranks the whole catalogue by popularity.
GLOBAL_COHORT = -1
GLOBAL_COHORT_WEIGHT = 0.01

# Pseudo-count added to each cohort's size to dampen scores from very small cohorts.
COHORT_PRIOR = 1.0

RANKS_PER_CHUNK = 1000


def recommend(history: DataFrame, count: int = 10, num_cohorts: int = 3) -> DataFrame:
    """Return each listener's top ``count`` unheard tracks, with ``rank`` and ``score``.

    Each listener is assigned to the ``num_cohorts`` cohorts that cover most of their library. More
    cohorts give more diverse recommendations at a proportionally higher cost.
    """
    libraries = checkpoint(history.select("user_id", "track_id").distinct())
    members = checkpoint(
        _assign_cohorts(libraries, _assign_track_cells(history), num_cohorts)
    )
    rankings = _rank_cohort_tracks(libraries, members)

    # A listener has heard at most library_size tracks, so a cohort's top library_size + count
    # tracks are guaranteed to include its best unheard ones.
    bounds = rankings.groupBy("circle").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    last_rank = least("last", col("first") + col("library_size") + count - 1)
    chunks = (
        members.join(broadcast(bounds), "circle")
        .withColumn("last", last_rank)
        .withColumn("first", explode(sequence("first", "last", lit(RANKS_PER_CHUNK))))
        # Chunks are tiny until they are exploded, so partitions must not be sized by input bytes.
        .repartition(
            history.sparkSession.sparkContext.defaultParallelism, "user_id", "first"
        )
    )
    ranks = sequence("first", least("last", col("first") + RANKS_PER_CHUNK - 1))
    candidates = chunks.select("user_id", "weight", explode(ranks).alias("rank"))

    scores = (
        skew_join(candidates, rankings, ["rank"])
        .groupBy("user_id", "track_id")
        .agg(F.max(col("weight") * col("reach")).alias("score"))
        .join(libraries, ["user_id", "track_id"], "left_anti")
    )
    top_tracks = top_n_per_key(scores, ["user_id"], [desc("score"), "track_id"], count)
    return top_tracks.select("user_id", "rank", "track_id", "score")


def _assign_track_cells(history: DataFrame) -> DataFrame:
    """Assign each track a cell from the features on its plays, or null if any is unknown."""
    cell = lit(0)
    for feature in CELL_MEASURES:
        level = least(floor(col(feature) * LEVELS), lit(LEVELS - 1))
        cell = cell * LEVELS + F.max(when(in_range(feature), level))
    return history.groupBy("track_id").agg(cell.alias("circle"))


def _assign_cohorts(
    libraries: DataFrame, cells: DataFrame, num_cohorts: int
) -> DataFrame:
    """Assign listeners to cohorts, weighted by the share of their library in each cell."""
    shares = (
        skew_join(libraries, cells, ["track_id"])
        .groupBy("user_id", "circle")
        .count()
        .withColumn("library_size", F.sum("count").over(Window.partitionBy("user_id")))
        .withColumn("weight", col("count") / col("library_size"))
    )
    order = [col("circle").isNull(), desc("count"), "circle"]
    top_cohorts = top_n_per_key(shares, ["user_id"], order, num_cohorts)
    global_members = top_cohorts.filter(col("rank") == 1).withColumns(
        {"circle": lit(GLOBAL_COHORT), "weight": lit(GLOBAL_COHORT_WEIGHT)}
    )
    members = top_cohorts.filter(col("circle").isNotNull()).unionByName(global_members)
    return members.select("user_id", "circle", "weight", "library_size")


def _rank_cohort_tracks(libraries: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each track's ``reach`` per cohort, with a global ``rank`` across all cohorts."""
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    total_weight = F.sum(col("weight").cast("decimal(8, 7)")).cast("double")
    sizes = members.groupBy("circle").agg((total_weight + COHORT_PRIOR).alias("size"))
    reach = (
        skew_join(libraries, members, ["user_id"], how="inner")
        .groupBy("circle", "track_id")
        .agg(total_weight.alias("listeners"))
        .join(broadcast(sizes), "circle")
        .select("circle", "track_id", (col("listeners") / col("size")).alias("reach"))
    )
    return with_global_rank(reach, ["circle", desc("reach"), "track_id"])
