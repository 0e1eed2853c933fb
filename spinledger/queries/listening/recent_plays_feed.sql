WITH first_rows AS (
    SELECT *
    FROM history
    QUALIFY row_number() OVER (
        PARTITION BY user_id, track_id, played_at ORDER BY upload_timestamp, unique_id
    ) = 1
)
SELECT
    user_id,
    CAST(row_number() OVER newest_first AS INTEGER) AS place,
    track_id,
    strftime(pacific_time, '%Y-%m-%d %H:%M:%S') AS played_pacific,
    track_name, artists, track_duration
FROM first_rows
WINDOW newest_first AS (PARTITION BY user_id ORDER BY played_at DESC, track_id)
QUALIFY place <= 50
