-- Every record with its values bound by header name.
WITH readings AS (
    SELECT
        *,
        if(list_position(names, names[field_no]) = field_no, names[field_no], NULL) AS name,
        if(regexp_full_match(text, '-?\d+'), TRY_CAST(text AS BIGINT), NULL) AS whole,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(text AS DOUBLE)
        END AS number,
        CASE WHEN regexp_full_match(
            text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)'
        ) THEN timezone('UTC', TRY_CAST(text AS TIMESTAMPTZ)) END AS instant
    FROM csv_cells
    JOIN csv_headers USING (file_id)
    WHERE record_no > 0
), bound AS (
    SELECT
        file_id,
        record_no,
        count(*) = max(len(names)) AND NOT bool_or(is_unclosed) AS is_complete,
        bool_and(text IS NULL OR CASE
            WHEN name IN ('played_at', 'upload_timestamp') THEN instant IS NOT NULL
            WHEN name IN ('duration_ms', 'key', 'mode', 'time_signature') THEN whole IS NOT NULL
            ELSE field_no <= 9 OR number IS NOT NULL
        END) AS all_fit,
        max(text) FILTER (name = 'track_id') AS track_id,
        max(text) FILTER (name = 'track_name') AS track_name,
        max(text) FILTER (name = 'artists') AS artists,
        max(instant) FILTER (name = 'played_at') AS played_at,
        max(whole) FILTER (name = 'duration_ms') AS duration_ms,
        max(text) FILTER (name = 'track_duration') AS track_duration,
        max(text) FILTER (name = 'track_url') AS track_url,
        max(instant) FILTER (name = 'upload_timestamp') AS upload_timestamp,
        max(text) FILTER (name = 'unique_id') AS unique_id,
        max(number) FILTER (name = 'danceability') AS danceability,
        max(number) FILTER (name = 'energy') AS energy,
        max(whole) FILTER (name = 'key') AS key,
        max(number) FILTER (name = 'loudness') AS loudness,
        max(whole) FILTER (name = 'mode') AS mode,
        max(number) FILTER (name = 'speechiness') AS speechiness,
        max(number) FILTER (name = 'acousticness') AS acousticness,
        max(number) FILTER (name = 'instrumentalness') AS instrumentalness,
        max(number) FILTER (name = 'liveness') AS liveness,
        max(number) FILTER (name = 'valence') AS valence,
        max(number) FILTER (name = 'tempo') AS tempo,
        max(whole) FILTER (name = 'time_signature') AS time_signature
    FROM readings
    GROUP BY file_id, record_no
)
SELECT
    file_id,
    user_id,
    bound.* EXCLUDE (file_id, is_complete, all_fit),
    is_complete
        AND track_id || track_name || artists || unique_id IS NOT NULL
        AND played_at IS NOT NULL
        AND upload_timestamp IS NOT NULL AS is_usable,
    is_usable AND all_fit AS is_sound
FROM bound
JOIN staged_files USING (file_id)
