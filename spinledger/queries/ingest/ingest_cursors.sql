SELECT user_id, latest_played_at, coalesce(latest_ms, 1722556800010) AS cursor_ms
FROM listeners
FULL JOIN latest_plays USING (user_id)
