"""Charts of the most played tracks and artists. History rows are counted without deduplication."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta, timezone
from itertools import chain
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    create_map,
    date_add,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from spinledger.functions.days import is_in_days
from spinledger.functions.instants import PACIFIC, local_week, utc_date
from spinledger.operators.ordered import UP_TO_CURRENT_ROW, with_global_rank
from spinledger.operators.picking import first_rows, top_n_overall, top_n_per_key
from spinledger.plans.plays import (
    FETCH_ORDER,
    PLAY_NATURAL_KEY,
    extract_plays,
    deduplicate_plays,
)
from spinledger.schemas import MOOD_FEATURES
from spinledger.sources.scratch import checkpoint

CHART_SIZE = 10

# Summaries take these from a track's earliest row, so results do not depend on input order.
ATTRIBUTES = ("track_name", "artists", "track_url", *MOOD_FEATURES)
FIRST_ROW_ORDER = ("played_at", "user_id", "unique_id", "upload_timestamp")

RANKED_TOP_TRACKS_SQL = """
WITH winners AS (
    SELECT track_id, count(*) AS times_played, min(played_at) AS played_at
    FROM IDENTIFIER(:history)
    GROUP BY track_id
    ORDER BY times_played DESC, track_id
    LIMIT :size
), described AS (
    SELECT /*+ BROADCAST(winners) */
        track_id,
        times_played,
        min_by(
            struct(track_name, artists, track_url, danceability, energy, valence),
            struct(user_id, unique_id, upload_timestamp)
        ) AS first_row
    FROM IDENTIFIER(:history) JOIN winners USING (track_id, played_at)
    GROUP BY track_id, times_played
)
SELECT
    row_number() OVER (ORDER BY times_played DESC, track_id) AS rank,
    track_id,
    times_played,
    first_row.*
FROM described
"""

TRACK_TOTALS_SQL = """
SELECT
    track_id,
    count(*) AS times_played,
    count(DISTINCT user_id) AS listeners,
    sum(duration_ms) AS total_duration_ms,
    max(played_at) AS last_played_at
FROM IDENTIFIER(:history)
WHERE play_day BETWEEN :first_day AND :last_day
  AND played_at >= :start AND played_at < :stop
GROUP BY track_id
"""


def chart_order() -> list[Column]:
    """Return the chart sort order: play count descending, with ties broken by lowest track id."""
    return [desc("times_played"), asc("track_id")]


def count_plays(history: DataFrame, *keys: Column | str) -> DataFrame:
    """Count plays as ``times_played``, grouped by track and any additional ``keys``."""
    return history.groupBy(*keys, "track_id").agg(count("*").alias("times_played"))


def most_played(history: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the ids and play counts of the most played tracks."""
    return count_plays(history).orderBy(*chart_order()).limit(size)


def summarize_tracks(
    history: DataFrame, keys: Sequence[str] = (), attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute each track's play count and earliest attributes in one streaming-safe aggregation."""
    group_keys = [*keys, "track_id"]
    projected = history.select(
        *dict.fromkeys([*group_keys, *attributes, *FIRST_ROW_ORDER])
    )
    summary = first_rows(
        projected, group_keys, FIRST_ROW_ORDER, count("*").alias("times_played")
    )
    return summary.select(*group_keys, "times_played", *attributes)


def top_tracks(history: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the most played tracks with their titles, artists, URLs and mood features.

    The top tracks are computed from two narrow columns, and only they are collected to the driver.
    Filtering on their first-play timestamps then lets a second scan skip nearly all files, which
    avoids sorting or shuffling titles. If present, ``play_day`` is assumed to be the history
    table's UTC date partition column.
    """
    totals = history.groupBy("track_id").agg(
        count("*").alias("times_played"), F.min("played_at").alias("first_played_at")
    )

    def get_plays_for_days(days: set[int]) -> DataFrame:
        is_partitioned = "play_day" in history.columns
        return (
            history.filter(is_in_days("play_day", days)) if is_partitioned else history
        )

    return summarize_top_tracks(totals, get_plays_for_days, size)


def summarize_top_tracks(
    totals: DataFrame,
    get_plays_for_days: Callable[[set[int]], DataFrame],
    size: int = CHART_SIZE,
) -> DataFrame:
    """Build the top tracks summary from per-track ``times_played`` and ``first_played_at``.

    ``get_plays_for_days`` must return at least the history rows for the requested UTC days.
    """
    first_day = unix_date(utc_date("first_played_at"))
    top_rows = (
        totals.orderBy(*chart_order())
        .limit(size)
        .withColumns(
            {"first_play": unix_micros("first_played_at"), "first_day": first_day}
        )
        .drop("first_played_at")
        .collect()
    )
    first_play_times = [timestamp_micros(lit(row.first_play)) for row in top_rows]
    days = {row.first_day for row in top_rows}
    candidates = get_plays_for_days(days).filter(
        col("played_at").isin(first_play_times)
    )

    counts = {row.track_id: row.times_played for row in top_rows}
    times_played = create_map(*map(lit, chain(*counts.items()))).cast(
        "map<string, bigint>"
    )
    track_details = summarize_tracks(
        candidates.filter(col("track_id").isin(list(counts)))
    )
    summary = track_details.withColumn("times_played", times_played[col("track_id")])
    return summary.orderBy(*chart_order()).limit(size)


def ranked_top_tracks(history: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the top tracks summary with a 1-based ``rank``. Tied tracks get distinct ranks."""
    return top_n_overall(top_tracks(history, size), "times_played", "track_id", size)


def ranked_top_tracks_sql(
    spark: SparkSession, view: str, size: int = CHART_SIZE
) -> DataFrame:
    """Run the Spark SQL equivalent of ``ranked_top_tracks`` against a named view or table."""
    return spark.sql(RANKED_TOP_TRACKS_SQL, args={"history": view, "size": size})


def track_totals_sql(
    spark: SparkSession,
    view: str,
    start_date: date,
    end_date: date,
    zone: str = PACIFIC,
) -> DataFrame:
    """Query track totals for an inclusive local date range from a view partitioned by play day."""
    start, stop = (
        datetime.combine(day, time.min, ZoneInfo(zone)).astimezone(timezone.utc)
        for day in (start_date, end_date + timedelta(days=1))
    )
    days = {"first_day": start.date(), "last_day": (stop - timedelta.resolution).date()}
    return spark.sql(
        TRACK_TOTALS_SQL, args={"history": view, "start": start, "stop": stop, **days}
    )


def feature_chart(ranked: DataFrame) -> DataFrame:
    """Unpivot a ranked summary to one row per track and mood feature."""
    return ranked.unpivot(
        ["rank", "track_id", "track_name"], MOOD_FEATURES, "feature", "value"
    )


def listener_top_tracks(history: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each listener's ranked top tracks summary, using only that listener's rows."""
    ranked = top_n_per_key(
        summarize_tracks(history, ["user_id"]), ["user_id"], chart_order(), size
    )
    return ranked.select("user_id", "rank", "track_id", "times_played", *ATTRIBUTES)


def listener_top_artists(responses: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each listener's most played artists, crediting every artist on a track.

    This reads raw responses because the history stores artists as a comma-separated string, and
    artist names can themselves contain commas.
    """
    fetched = extract_plays(responses).select(
        *PLAY_NATURAL_KEY, *FETCH_ORDER, "artist_names"
    )
    artist = explode(array_distinct(array_compact("artist_names")))
    artist_totals = (
        deduplicate_plays(fetched, PLAY_NATURAL_KEY)
        .select("user_id", "track_id", artist.alias("artist"))
        .groupBy("user_id", "artist")
        .agg(count("*").alias("plays"), count_distinct("track_id").alias("tracks"))
    )
    ranked = top_n_per_key(artist_totals, ["user_id"], [desc("plays"), "artist"], size)
    return ranked.select("user_id", "rank", "artist", "plays", "tracks")


def top_tracks_by_load_day(history: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return a snapshot of the all-time chart as of the end of each load day.

    Cumulative counts never decrease, so a charting track must also have been in the top ``size``
    of the tracks loaded on its most recent load day. Only those candidates are forward-filled,
    rather than the whole catalogue.
    """
    daily_counts = count_plays(history, utc_date("upload_timestamp").alias("load_day"))
    window = Window.partitionBy("track_id").orderBy("load_day")
    totals = daily_counts.select(
        "load_day",
        "track_id",
        F.sum("times_played")
        .over(window.rowsBetween(*UP_TO_CURRENT_ROW))
        .alias("times_played"),
        lead("load_day").over(window).alias("next_day"),
    )
    candidates = top_n_per_key(totals, ["load_day"], chart_order(), size).withColumn(
        "all_days", daily_counts.agg(collect_set("load_day")).scalar()
    )

    def is_valid_on(day: Column) -> Column:
        return (day >= col("load_day")) & coalesce(day < col("next_day"), lit(True))

    forward_filled = candidates.select(
        explode(F.filter("all_days", is_valid_on)).alias("load_day"),
        "track_id",
        "times_played",
    )
    ranked = top_n_per_key(forward_filled, ["load_day"], chart_order(), size)
    return ranked.select("load_day", "rank", "track_id", "times_played")


def weekly_chart(
    history: DataFrame, size: int = CHART_SIZE, zone: str = PACIFIC
) -> DataFrame:
    """Return weekly charts with each entry's previous-week rank and number of weeks on the chart.

    The previous rank can be far outside the top ``size``. It is computed by counting the tracks
    that sort ahead of the entry, which avoids ranking the entire week.
    """
    weekly = checkpoint(
        count_plays(history, local_week("played_at", zone).alias("week_start"))
    )
    chart = top_n_per_key(weekly, ["week_start"], chart_order(), size)
    previous_week = weekly.withColumn("week_start", date_add("week_start", 7))
    sort_key = struct((-col("times_played")).alias("behind"), "track_id")

    # Use null-safe equality. With plain equality, Spark would push a not-null filter into only this
    # branch of the plan and compute the chart twice. The next join drops null weeks anyway.
    join_keys = ["week_start", "track_id"]
    chart_keys = chart.select(*join_keys).toDF("chart_week", "chart_track")
    is_charted = expr("week_start <=> chart_week AND track_id = chart_track")

    # Both broadcast DataFrames have at most ``size`` rows per week.
    entries = previous_week.join(broadcast(chart_keys), is_charted).select(
        "week_start", sort_key.alias("entry")
    )
    previous_ranks = (
        previous_week.join(broadcast(entries), "week_start")
        .filter(sort_key <= col("entry"))
        .groupBy("week_start", "entry.track_id")
        .agg(count("*").alias("previous_rank"))
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy("track_id").orderBy("week_start")
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "week_start",
        "rank",
        "track_id",
        "times_played",
        "previous_rank",
        weeks_on_chart.cast("long").alias("weeks_on_chart"),
    )


def play_shares(history: DataFrame) -> DataFrame:
    """Return each track's rank, share of all plays, and cumulative share in rank order."""
    ranked = with_global_rank(
        count_plays(history), chart_order(), running_count="times_played"
    )
    total = ranked.agg(F.sum("times_played")).scalar()
    return ranked.select(
        "track_id",
        "times_played",
        "rank",
        (col("times_played") / total).alias("share"),
        (col("running_count") / total).alias("cumulative_share"),
    )
