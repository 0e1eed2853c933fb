WITH readings AS (
    SELECT track_id, feature, if(isfinite(value), value, NULL) AS value
    FROM newest_features UNPIVOT INCLUDE NULLS (value FOR feature IN (
        acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness,
        tempo, valence
    ))
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS tracks,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM readings AS a
JOIN readings AS b ON a.track_id = b.track_id AND a.feature < b.feature
GROUP BY ALL
