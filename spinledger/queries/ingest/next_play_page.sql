SELECT
    user_id, unique_id, track_id, played_at,
    CAST(rank() OVER (PARTITION BY user_id ORDER BY played_at) AS INTEGER) AS place
FROM first_fetches
LEFT JOIN latest_plays USING (user_id)
WHERE epoch_us(played_at) // 1000 > coalesce(latest_ms, 1722556800010)
QUALIFY place <= 50
