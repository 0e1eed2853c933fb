SELECT
    track_id, times_played, rank,
    times_played / sum(times_played) OVER () AS share,
    sum(times_played) OVER (ORDER BY rank) / sum(times_played) OVER () AS cumulative_share
FROM ranked_tracks
