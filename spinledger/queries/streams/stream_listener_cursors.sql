SELECT
    user_id,
    count(DISTINCT batch_id) AS polls,
    count(DISTINCT batch_id) FILTER (failed) AS failed_polls,
    max(fetched_at) FILTER (NOT failed) AS last_success_at,
    greatest(1722556800010, epoch_us(max(played_at)) // 1000) AS cursor_ms
FROM decoded_polls
LEFT JOIN valid_items USING (batch_id, user_id)
GROUP BY user_id
