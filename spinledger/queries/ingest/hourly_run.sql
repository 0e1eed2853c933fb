WITH added AS (
    SELECT *
    FROM items_after_cursor
    ANTI JOIN history USING (user_id, unique_id)
    LEFT JOIN last_elements USING (track_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, unique_id ORDER BY upload_timestamp, batch_id, position
    ) = 1
)
SELECT
    track_id,
    count(*) OVER (PARTITION BY track_id) AS times_played,
    track_name, artists, track_url, danceability, energy, valence
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM added)
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY played_at, user_id, unique_id, upload_timestamp
) = 1
ORDER BY times_played DESC, track_id
LIMIT 10
