SELECT
    window_start,
    CAST(row_number() OVER chart AS INTEGER) AS rank,
    track_id,
    count(*) AS times_played
FROM (
    SELECT track_id, CAST(played_at AS DATE) - CAST(unnest(range(7)) AS INTEGER) AS window_start
    FROM history
)
GROUP BY window_start, track_id
WINDOW chart AS (PARTITION BY window_start ORDER BY count(*) DESC, track_id)
QUALIFY rank <= 10
