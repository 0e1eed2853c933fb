SELECT
    track_id,
    count(*) FILTER (upload_timestamp < TIMESTAMP '2024-11-01') AS plays_before,
    count(*) FILTER (upload_timestamp >= TIMESTAMP '2024-11-01') AS plays_added,
    count(*) AS times_played,
    min(played_at) AS first_played_at,
    max(played_at) AS last_played_at
FROM history
GROUP BY track_id
