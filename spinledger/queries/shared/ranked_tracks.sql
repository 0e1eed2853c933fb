-- Every track's first row, count and place in the all-time chart.
SELECT *, row_number() OVER (ORDER BY times_played DESC, track_id) AS rank
FROM (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS times_played
    FROM history
    QUALIFY row_number() OVER (
        PARTITION BY track_id ORDER BY played_at, user_id, unique_id, upload_timestamp
    ) = 1
)
