SELECT
    date_trunc('hour', played_at) AS hour_start,
    count(DISTINCT (user_id, track_id, played_at)) AS plays,
    count(DISTINCT user_id) AS listeners
FROM valid_items
GROUP BY hour_start
