WITH donors AS (
    SELECT * EXCLUDE (fetched_at)
    FROM feature_versions
    WHERE coalesce(
        danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
        liveness, valence, tempo, time_signature
    ) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1
), bare AS (
    SELECT user_id, unique_id, upload_timestamp, track_id
    FROM history
    WHERE coalesce(
        danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
        liveness, valence, tempo, time_signature
    ) IS NULL
)
SELECT * FROM bare JOIN donors USING (track_id)
