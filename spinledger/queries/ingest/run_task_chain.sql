WITH added AS (
    SELECT * FROM items_after_cursor LEFT JOIN last_elements USING (track_id)
)
SELECT
    track_id,
    count(*) OVER own_track AS times_played,
    track_name, artists, track_url, danceability, energy, valence,
    count(batch_id) OVER own_track AS plays_added,
    count(DISTINCT batch_id) OVER () AS batches_loaded,
    count(batch_id) OVER () AS rows_loaded,
    count(*) OVER () AS history_rows
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM added)
WINDOW own_track AS (PARTITION BY track_id)
QUALIFY row_number() OVER (own_track ORDER BY played_at, user_id, unique_id, upload_timestamp) = 1
ORDER BY times_played DESC, track_id
LIMIT 10
