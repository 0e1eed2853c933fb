WITH numbers AS (
    SELECT
        track_id, CAST(duration_ms AS DOUBLE) AS duration_ms, danceability, energy, key, loudness,
        mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, time_signature
    FROM history
), judged AS (
    SELECT
        *,
        NOT isfinite(value) OR NOT CASE
            WHEN column_name IN ('tempo', 'duration_ms') THEN value > 0
            WHEN column_name = 'key' THEN value BETWEEN -1 AND 11
            WHEN column_name = 'loudness' THEN value BETWEEN -60 AND 0
            WHEN column_name = 'time_signature' THEN value BETWEEN 3 AND 7
            ELSE value BETWEEN 0 AND 1
        END AS is_bad
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (track_id))))
)
SELECT
    column_name,
    count(*) - count(value) AS null_rows,
    count(*) FILTER (is_bad) AS bad_rows,
    count(DISTINCT track_id) FILTER (is_bad) AS bad_tracks,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM judged
GROUP BY column_name
