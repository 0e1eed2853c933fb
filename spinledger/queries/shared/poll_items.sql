-- Every item of the polls. A field of the wrong JSON type is null.
SELECT
    batch_id,
    CAST(position AS INTEGER) AS position,
    user_id,
    fetched_at,
    if(json_type(item, '$.track.id') = 'VARCHAR', item ->> '$.track.id', NULL) AS track_id,
    if(json_type(item, '$.track.name') = 'VARCHAR', item ->> '$.track.name', NULL) AS track_name,
    CASE WHEN json_type(item, '$.track.artists') = 'ARRAY' THEN [
        artist ->> '$.name'
        FOR artist IN json_extract(item, '$.track.artists[*]')
        IF json_type(artist, '$.name') = 'VARCHAR'
    ] END AS artist_names,
    CASE WHEN json_type(item, '$.track.duration_ms') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(item ->> '$.track.duration_ms' AS BIGINT)
    END AS duration_ms,
    CASE WHEN json_type(item, '$.track.external_urls.web') = 'VARCHAR'
        THEN item ->> '$.track.external_urls.web'
    END AS track_url,
    if(json_type(item, '$.played_at') = 'VARCHAR', item ->> '$.played_at', NULL) AS raw_played_at,
    CASE WHEN regexp_full_match(
        raw_played_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)'
    ) THEN timezone('UTC', TRY_CAST(raw_played_at AS TIMESTAMPTZ)) END AS played_at
FROM (
    SELECT *, unnest(entries) AS item, generate_subscripts(entries, 1) AS position
    FROM (
        SELECT batch_id, user_id, fetched_at, json_extract(document, '$.items[*]') AS entries
        FROM decoded_polls
        WHERE status = 'ok'
    )
)
