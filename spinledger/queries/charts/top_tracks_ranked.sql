SELECT
    CAST(rank AS INTEGER) AS rank,
    track_id, times_played, track_name, artists, track_url, danceability, energy, valence
FROM ranked_tracks
WHERE rank <= 10
