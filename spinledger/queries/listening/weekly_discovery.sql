SELECT
    user_id,
    week_start,
    count(DISTINCT track_id) AS tracks,
    count(DISTINCT track_id) FILTER (week_start = first_week) AS new_tracks,
    CAST(sum(new_tracks) OVER (PARTITION BY user_id ORDER BY week_start) AS BIGINT) AS library_size
FROM (SELECT *, min(week_start) OVER (PARTITION BY user_id, track_id) AS first_week FROM history)
GROUP BY user_id, week_start
