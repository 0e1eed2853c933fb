WITH numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (gap_us > 1800000000) OVER (
            PARTITION BY user_id ORDER BY played_at, track_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS session
    FROM ordered_plays
)
SELECT
    user_id,
    CAST(session AS INTEGER) AS session_no,
    min(played_at) AS started_at,
    max(played_at) AS last_played_at,
    first(track_id ORDER BY played_at, track_id) AS first_track_id,
    last(track_id ORDER BY played_at, track_id) AS last_track_id,
    count(*) AS plays,
    count(DISTINCT track_id) AS tracks
FROM numbered
GROUP BY user_id, session
