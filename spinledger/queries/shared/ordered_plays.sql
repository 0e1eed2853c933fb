-- Each distinct play with the listener's next one, and whether it was skipped.
SELECT
    *,
    CASE
        WHEN duration_ms > 0 AND gap_us > 0 AND gap_us <= 1800000000
        THEN gap_us / 500 < duration_ms
    END AS was_skipped
FROM (
    SELECT
        user_id,
        played_at,
        track_id,
        max(duration_ms) AS duration_ms,
        lead(track_id) OVER in_order AS next_track_id,
        epoch_us(lead(played_at) OVER in_order) - epoch_us(played_at) AS gap_us
    FROM history
    GROUP BY user_id, played_at, track_id
    WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at, track_id)
)
