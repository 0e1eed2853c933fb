WITH places AS (
    SELECT
        user_id,
        track_id,
        row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id) AS place
    FROM history
    GROUP BY user_id, track_id
), readings AS (
    SELECT
        user_id,
        place,
        unnest(['danceability', 'energy', 'valence']) AS feature,
        unnest([if(isfinite(x), x, NULL) FOR x IN [danceability, energy, valence]]) AS value
    FROM history
    JOIN places USING (user_id, track_id)
)
SELECT
    user_id,
    feature,
    count(value) AS rated_plays,
    avg(value) AS listener_mean,
    avg(value) FILTER (place <= 10) AS top_ten_mean,
    overall_mean
FROM readings
JOIN (SELECT feature, avg(value) AS overall_mean FROM readings GROUP BY feature) USING (feature)
GROUP BY ALL
