WITH measured AS (
    SELECT track_id
    FROM feature_versions
    WHERE coalesce(
        danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
        liveness, valence, tempo, time_signature
    ) IS NOT NULL
), wanted AS (
    SELECT *, (row_number() OVER (ORDER BY rank) + 49) // 50 AS request_no
    FROM ranked_tracks
    ANTI JOIN measured USING (track_id)
)
SELECT
    request_no,
    string_agg(track_id, ',' ORDER BY rank) AS track_ids,
    count(*) AS track_count,
    CAST(sum(times_played) AS BIGINT) AS plays
FROM wanted
GROUP BY request_no
