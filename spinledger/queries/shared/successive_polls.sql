-- Each poll with the cursor that the history and the polls before it leave.
SELECT
    batch_id,
    user_id,
    fetched_at,
    greatest(coalesce(latest_ms, 1722556800010), max(newest_ms) OVER (
        PARTITION BY user_id ORDER BY fetched_at, batch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS cursor_before_ms
FROM decoded_polls
LEFT JOIN latest_plays USING (user_id)
LEFT JOIN (
    SELECT batch_id, epoch_us(max(played_at)) // 1000 AS newest_ms
    FROM valid_items
    GROUP BY batch_id
) USING (batch_id)
