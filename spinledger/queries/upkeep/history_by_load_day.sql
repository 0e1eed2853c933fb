SELECT
    CAST(upload_timestamp AS DATE) AS load_day,
    count(*) AS plays,
    count(DISTINCT (user_id, upload_timestamp)) AS batches,
    min(played_at) AS first_played_at,
    max(played_at) AS last_played_at,
    count(*) FILTER (CAST(played_at AS DATE) < CAST(upload_timestamp AS DATE)) AS earlier_day_plays
FROM history
GROUP BY load_day
