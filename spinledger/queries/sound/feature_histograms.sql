WITH readings AS (
    SELECT track_id, feature, least(floor(value * 10), 9) AS bin
    FROM history UNPIVOT (value FOR feature IN (
        danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence
    ))
    WHERE value BETWEEN 0 AND 1
), grid AS (
    SELECT feature, unnest(range(10)) AS bin
    FROM unnest([
        'danceability', 'energy', 'speechiness', 'acousticness', 'instrumentalness', 'liveness',
        'valence'
    ]) AS names (feature)
)
SELECT
    feature,
    CAST(bin AS INTEGER) AS bin,
    count(track_id) AS plays,
    count(DISTINCT track_id) AS tracks
FROM grid
LEFT JOIN readings USING (feature, bin)
GROUP BY ALL
