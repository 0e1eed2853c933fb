SELECT
    batch_id, user_id, cursor_before_ms,
    count(*) FILTER (epoch_us(played_at) // 1000 > cursor_before_ms) AS new_items,
    count(*) FILTER (epoch_us(played_at) // 1000 <= cursor_before_ms) AS stale_items,
    if(new_items > 0, epoch_us(max(played_at)) // 1000, cursor_before_ms) AS cursor_after_ms,
    if(new_items > 0, 'loaded', 'skipped') AS outcome
FROM successive_polls
LEFT JOIN valid_items USING (batch_id, user_id)
GROUP BY batch_id, user_id, cursor_before_ms
