WITH plays AS (
    SELECT
        user_id,
        epoch_us(played_at) // 1000 AS played_ms,
        count(*) FILTER (upload_timestamp < '2024-10-28') AS kept,
        count(*) - kept AS removed,
        coalesce(
            max(CASE WHEN kept > 0 THEN played_ms END) OVER (PARTITION BY user_id), 1722556800010
        ) AS cursor_after_ms
    FROM history
    GROUP BY user_id, track_id, played_at
)
SELECT
    user_id,
    CAST(sum(kept) AS BIGINT) AS rows_kept,
    CAST(sum(removed) AS BIGINT) AS rows_removed,
    max(played_ms) AS cursor_before_ms,
    cursor_after_ms,
    count(*) FILTER (kept = 0 AND played_ms > cursor_after_ms) AS refetchable_plays,
    count(*) FILTER (kept = 0 AND played_ms <= cursor_after_ms) AS stranded_plays
FROM plays
GROUP BY user_id, cursor_after_ms
