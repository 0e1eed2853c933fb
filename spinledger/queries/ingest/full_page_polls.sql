SELECT
    batch_id, user_id, fetched_at, item_count, cursor_before_ms, oldest_play_ms,
    oldest_play_ms - least(oldest_play_ms, cursor_before_ms) AS uncovered_ms
FROM successive_polls
JOIN (SELECT batch_id, max(position) AS item_count FROM poll_items GROUP BY ALL) USING (batch_id)
LEFT JOIN (
    SELECT batch_id, epoch_us(min(played_at)) // 1000 AS oldest_play_ms
    FROM valid_items
    GROUP BY batch_id
) USING (batch_id)
WHERE item_count >= 50
