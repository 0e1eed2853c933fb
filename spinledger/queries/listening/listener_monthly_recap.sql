WITH counted AS (
    SELECT
        *,
        CAST(date_trunc('month', pacific_day) AS DATE) AS month_start,
        count(*) OVER (PARTITION BY user_id, month_start, track_id) AS track_plays,
        count(*) OVER (PARTITION BY user_id, pacific_day) AS day_plays
    FROM history
)
SELECT
    user_id,
    month_start,
    count(*) AS plays,
    count(DISTINCT track_id) AS tracks,
    count(DISTINCT pacific_day) AS active_days,
    CAST(sum(coalesce(duration_ms, 0)) AS BIGINT) AS total_duration_ms,
    first(track_id ORDER BY track_plays DESC, track_id) AS top_track_id,
    max(track_plays) AS top_track_plays,
    first(pacific_day ORDER BY day_plays DESC, pacific_day) AS busiest_day,
    avg(valence) FILTER (isfinite(valence)) AS mean_valence
FROM counted
GROUP BY user_id, month_start
