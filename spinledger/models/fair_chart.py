"""A top songs chart that is robust to duplicate loads, venue accounts, bots and re-releases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from spinledger.models.unusual_listeners import flag_listeners
from spinledger.models.variants import match_variants
from spinledger.operators.joins import skew_join
from spinledger.operators.picking import top_n_overall
from spinledger.plans.charts import CHART_SIZE
from spinledger.plans.features import hot_tracks
from spinledger.plans.plays import distinct_plays


def fair_top_songs(
    history: DataFrame,
    listeners: DataFrame,
    track_features: DataFrame,
    size: int = CHART_SIZE,
) -> DataFrame:
    """Return the top songs by deduplicated plays across variants, excluding flagged accounts."""
    flagged_users = (
        flag_listeners(history, listeners).filter("is_unusual").select("user_id")
    )
    songs = match_variants(history, track_features).select(
        "track_id", "song_id", "song_name"
    )
    valid_plays = skew_join(
        distinct_plays(history), flagged_users, ["user_id"], "left_anti"
    )
    totals = (
        skew_join(valid_plays, songs, ["track_id"], hot=hot_tracks(history))
        .groupBy("song_id", "song_name")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    return top_n_overall(totals, "plays", "song_id", size)
