"""Listening activity metrics by time period and listener.

Windows partitioned by listener alone run on daily or weekly aggregates, never on raw plays.
"""

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    spark_partition_id,
    struct,
    substring_index,
    trunc,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    zeroifnull,
)

from spinledger.functions.instants import (
    PACIFIC,
    local_date,
    local_hour,
    format_local_timestamp,
    local_week,
)
from spinledger.functions.measures import finite_or_null
from spinledger.operators.joins import HotKeys, skew_join
from spinledger.operators.ordered import UP_TO_CURRENT_ROW
from spinledger.operators.picking import first_rows, top_n_per_key, most_frequent
from spinledger.operators.shaping import stack_columns
from spinledger.plans.plays import LOAD_ORDER, PLAY_NATURAL_KEY

FEED_LENGTH = 50

# IANA zone names that the JVM does not support, mapped to supported equivalents.
ZONE_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}


def recent_plays(
    history: DataFrame, length: int = FEED_LENGTH, zone: str = PACIFIC
) -> DataFrame:
    """Return each listener's latest distinct plays, newest first, with local timestamps.

    The rank filter runs before deduplication so that map tasks shuffle only their latest plays.
    Hot listener keys are salted first, since their rows may all be duplicates that tie in rank.
    """
    display_cols = ["track_name", "artists", "track_duration"]
    order_by = [desc("played_at"), "track_id"]
    salt = HotKeys.of(history, ["user_id"], spark_partition_id()).salt()
    salted = history.select(
        *PLAY_NATURAL_KEY, *LOAD_ORDER, *display_cols, salt.alias("salt")
    )
    rank = dense_rank().over(Window.partitionBy("user_id", "salt").orderBy(*order_by))
    candidates = salted.withColumn("place", rank).filter(col("place") <= length)
    plays = first_rows(candidates.drop("salt", "place"), PLAY_NATURAL_KEY, LOAD_ORDER)
    latest = top_n_per_key(plays, ["user_id"], order_by, length, "place")
    local_played_at = format_local_timestamp("played_at", zone).alias("played_pacific")
    return latest.select("user_id", "place", "track_id", local_played_at, *display_cols)


def monthly_recap(history: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Compute play totals, top track, busiest day and mean valence per listener and month."""
    group_keys = ["user_id", "month_start"]
    plays = history.withColumn("day", local_date("played_at", zone)).withColumn(
        "month_start", trunc("day", "month")
    )
    daily_totals = plays.groupBy(*group_keys, "day").agg(
        count("*").alias("plays"),
        F.sum(zeroifnull("duration_ms")).alias("duration_ms"),
        F.sum(finite_or_null("valence")).alias("valence"),
        count(finite_or_null("valence")).alias("rated"),
    )
    activity_stats = daily_totals.groupBy(*group_keys).agg(
        F.sum("plays").alias("plays"),
        count("*").alias("active_days"),
        F.sum("duration_ms").alias("total_duration_ms"),
        most_frequent("day", "plays").alias("busiest_day"),
        try_divide(F.sum("valence"), F.sum("rated")).alias("mean_valence"),
    )
    track_counts = plays.groupBy(*group_keys, "track_id").count()
    track_stats = track_counts.groupBy(*group_keys).agg(
        count("*").alias("tracks"),
        most_frequent("track_id", "count").alias("top_track_id"),
        F.max("count").alias("top_track_plays"),
    )
    return activity_stats.join(track_stats, group_keys).select(
        *group_keys,
        "plays",
        "tracks",
        "active_days",
        "total_duration_ms",
        "top_track_id",
        "top_track_plays",
        "busiest_day",
        "mean_valence",
    )


def time_totals(history: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Roll up plays, listening time, listeners and tracks by day, by month and overall.

    Rows are pre-aggregated by (day, listener) and (day, track) before expanding to rollup levels.
    """
    day = col("day").cast("string")
    periods = {"day": day, "month": substring_index(day, "-", 2), "all": lit("all")}
    rollup_levels = stack_columns(
        "level", periods, lambda level: {"period": periods[level]}
    )
    plays = history.withColumn("day", local_date("played_at", zone))

    listener_totals = (
        plays.groupBy("day", "user_id")
        .agg(
            count("*").alias("plays"),
            F.sum(zeroifnull("duration_ms")).alias("duration_ms"),
        )
        .select("*", rollup_levels)
        .groupBy("level", "period")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("duration_ms").alias("total_duration_ms"),
            count_distinct("user_id").alias("listeners"),
        )
    )
    track_totals = (
        plays.select("day", "track_id")
        .distinct()
        .select("*", rollup_levels)
        .groupBy("level", "period")
        .agg(count_distinct("track_id").alias("tracks"))
    )
    return listener_totals.join(track_totals, ["level", "period"])


def _is_zone_name(spark: SparkSession, col_name: str) -> Column:
    """Check whether a column value exactly matches an IANA zone name that Spark supports.

    Spark fails on unknown zones, but accepts offsets and abbreviations that are not IANA names.
    """
    zone_id = spark._jvm.java.time.ZoneId
    zone_id_sets = [zone_id.getAvailableZoneIds(), zone_id.SHORT_IDS.keySet()]
    jvm_zones = {
        name
        for id_set in zone_id_sets
        for name in str(id_set.toString())[1:-1].split(", ")
    }
    valid_zones = sorted((jvm_zones | {"GMT+0", "GMT-0"}) & available_timezones())
    return expr(f"{col_name} IN ({', '.join(map(repr, valid_zones))})")


def with_listener_time_zone(
    df: DataFrame, listeners: DataFrame, default_zone: str = PACIFIC
) -> DataFrame:
    """Add each listener's ``time_zone``, using the default where ``has_time_zone`` is false."""
    zones = listeners.select("user_id", "time_zone").replace(
        ZONE_ALIASES, subset=["time_zone"]
    )
    joined = skew_join(
        df, zones.filter(_is_zone_name(df.sparkSession, "time_zone")), ["user_id"]
    )
    flagged = joined.withColumn("has_time_zone", col("time_zone").isNotNull())
    return flagged.fillna(default_zone, ["time_zone"])


def listening_clock(
    history: DataFrame, listeners: DataFrame, default_zone: str = PACIFIC
) -> DataFrame:
    """Aggregate plays, listeners and energy by listener-local weekday (1 is Monday) and hour."""
    zone = col("time_zone")
    return (
        with_listener_time_zone(history, listeners, default_zone)
        .groupBy(
            (weekday(local_date("played_at", zone)) + 1).alias("weekday"),
            local_hour("played_at", zone).alias("hour"),
        )
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            avg(finite_or_null("energy")).alias("mean_energy"),
        )
    )


def streaks(history: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Count each listener's consecutive-day streaks and find the longest (earliest on ties)."""
    active_days = history.select(
        "user_id", local_date("played_at", zone).alias("day")
    ).distinct()
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streak_ranges = (
        active_days.withColumn("streak", unix_date("day") - row_number)
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    return streak_ranges.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        most_frequent("start", "days").alias("longest_start"),
        most_frequent("end", "days").alias("longest_end"),
    )


def weekly_discovery(history: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Count distinct tracks, new tracks and cumulative library size per listener and week."""
    week = local_week("played_at", zone).alias("week_start")
    first_week = F.min("week_start").over(Window.partitionBy("user_id", "track_id"))
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("week_start")
        .rowsBetween(*UP_TO_CURRENT_ROW)
    )
    return (
        history.select("user_id", "track_id", week)
        .distinct()
        .withColumn("is_new", col("week_start") == first_week)
        .groupBy("user_id", "week_start")
        .agg(count("*").alias("tracks"), count_if("is_new").alias("new_tracks"))
        .withColumn("library_size", F.sum("new_tracks").over(running_window))
    )


def cohorts(history: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Compute weekly retention for cohorts of listeners grouped by their first active week."""
    active_weeks = history.select(
        "user_id", local_week("played_at", zone).alias("week")
    ).distinct()
    cohort_counts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    counts_by_week = map_from_entries(collect_list(struct("week", "count")))
    last_week = history.agg(local_week(F.max("played_at"), zone)).scalar()
    max_weeks_since = (datediff(last_week, "cohort_week") / 7).cast("int")

    cohort_size = try_element_at("by_week", col("cohort_week"))
    activity_week = date_add("cohort_week", col("weeks_since") * 7)
    active_listeners = zeroifnull(try_element_at("by_week", activity_week))
    return (
        cohort_counts.groupBy("cohort_week")
        .agg(counts_by_week.alias("by_week"))
        .withColumn("span", max_weeks_since)
        .withColumn("weeks_since", explode(sequence(lit(0), "span")))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            active_listeners.alias("active_listeners"),
            (active_listeners / cohort_size).alias("retention"),
        )
    )
