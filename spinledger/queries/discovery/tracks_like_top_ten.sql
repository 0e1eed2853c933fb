WITH points AS (
    SELECT
        track_id,
        CAST(round(danceability * 1000) AS BIGINT) AS x,
        CAST(round(energy * 1000) AS BIGINT) AS y,
        CAST(round(valence * 1000) AS BIGINT) AS z
    FROM newest_features
    WHERE danceability BETWEEN 0 AND 1 AND energy BETWEEN 0 AND 1 AND valence BETWEEN 0 AND 1
), distances AS (
    SELECT
        a.track_id,
        b.track_id AS similar_track_id,
        CAST((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2 AS BIGINT) AS squared_distance
    FROM points AS a
    JOIN points AS b ON a.track_id <> b.track_id
    WHERE a.track_id IN (SELECT track_id FROM ranked_tracks WHERE rank <= 10)
)
SELECT
    track_id,
    CAST(row_number() OVER nearest_first AS INTEGER) AS rank,
    similar_track_id, squared_distance
FROM distances
WINDOW nearest_first AS (PARTITION BY track_id ORDER BY squared_distance, similar_track_id)
QUALIFY rank <= 10
