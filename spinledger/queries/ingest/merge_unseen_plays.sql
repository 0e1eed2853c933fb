SELECT
    * EXCLUDE (fetched_at, latest_played_at, latest_ms),
    coalesce(played_at <= latest_played_at, false) AS is_late
FROM first_fetches
ANTI JOIN history USING (user_id, unique_id)
LEFT JOIN newest_features USING (track_id)
LEFT JOIN latest_plays USING (user_id)
