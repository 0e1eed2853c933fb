WITH stored AS (
    SELECT *
    FROM valid_items
    LEFT JOIN last_elements USING (track_id)
    WHERE epoch_us(played_at) // 1000 > 1722556800010
    QUALIFY row_number() OVER (
        PARTITION BY user_id, unique_id ORDER BY upload_timestamp, batch_id, position
    ) = 1
)
SELECT
    CAST(played_at AS DATE) AS play_day,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    count(DISTINCT track_id) AS tracks,
    count(*) FILTER (coalesce(
        danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
        liveness, valence, tempo, time_signature
    ) IS NULL) AS plays_without_features,
    max(upload_timestamp) AS last_upload
FROM stored
GROUP BY play_day
