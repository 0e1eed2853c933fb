SELECT
    track_id,
    count(*) AS times_played,
    count(DISTINCT user_id) AS listeners,
    CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms,
    max(played_at) AS last_played_at
FROM history
WHERE pacific_day BETWEEN DATE '2024-10-28' AND DATE '2024-11-03'
GROUP BY track_id
