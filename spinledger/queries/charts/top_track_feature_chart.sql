SELECT
    CAST(rank AS INTEGER) AS rank,
    track_id,
    track_name,
    unnest(['danceability', 'energy', 'valence']) AS feature,
    unnest([danceability, energy, valence]) AS value
FROM ranked_tracks
WHERE rank <= 10
