WITH first_rows AS (
    SELECT *, count(*) OVER own_track AS times_played
    FROM history
    WINDOW own_track AS (PARTITION BY user_id, track_id)
    QUALIFY row_number() OVER (own_track ORDER BY played_at, unique_id, upload_timestamp) = 1
)
SELECT
    user_id,
    CAST(row_number() OVER chart AS INTEGER) AS rank,
    track_id, times_played, track_name, artists, track_url, danceability, energy, valence
FROM first_rows
WINDOW chart AS (PARTITION BY user_id ORDER BY times_played DESC, track_id)
QUALIFY rank <= 10
