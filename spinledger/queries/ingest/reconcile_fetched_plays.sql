WITH fates AS (
    SELECT DISTINCT
        user_id, track_id, played_at,
        CASE
            WHEN history.unique_id IS NOT NULL THEN 'loaded'
            WHEN epoch_us(played_at) // 1000 > coalesce(latest_ms, 1722556800010) THEN 'pending'
            ELSE 'lost'
        END AS fate
    FROM valid_items
    LEFT JOIN history USING (user_id, track_id, played_at)
    LEFT JOIN latest_plays USING (user_id)
)
SELECT
    user_id,
    count(*) AS fetched,
    count(*) FILTER (fate = 'loaded') AS loaded,
    count(*) FILTER (fate = 'pending') AS pending,
    count(*) FILTER (fate = 'lost') AS lost,
    min(played_at) FILTER (fate = 'lost') AS oldest_lost_at
FROM fates
GROUP BY user_id
