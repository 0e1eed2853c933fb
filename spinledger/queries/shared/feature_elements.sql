-- Every entry of the feature responses that names a track.
WITH documents AS (
    SELECT DISTINCT
        response_id,
        batch_id,
        make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        CASE WHEN json_valid(body) THEN body END AS document
    FROM feature_responses
), entries AS (
    SELECT
        * EXCLUDE (document),
        unnest(json_extract(document, '$.audio_features[*]')) AS entry,
        generate_subscripts(json_extract(document, '$.audio_features[*]'), 1) AS position
    FROM documents
    WHERE coalesce(json_type(document, '$.error'), 'NULL') = 'NULL'
)
SELECT
    batch_id,
    response_id,
    CAST(position AS INTEGER) AS position,
    fetched_at,
    entry ->> '$.id' AS track_id,
    unnest(json_transform(entry, '{
        "danceability": "DOUBLE", "energy": "DOUBLE", "key": "BIGINT", "loudness": "DOUBLE",
        "mode": "BIGINT", "speechiness": "DOUBLE", "acousticness": "DOUBLE",
        "instrumentalness": "DOUBLE", "liveness": "DOUBLE", "valence": "DOUBLE",
        "tempo": "DOUBLE", "time_signature": "BIGINT"
    }'))
FROM entries
WHERE json_type(entry, '$.id') = 'VARCHAR'
