-- Each listener's latest loaded play.
SELECT user_id, max(played_at) AS latest_played_at, epoch_us(max(played_at)) // 1000 AS latest_ms
FROM history
GROUP BY user_id
