-- Each poll once, with its JSON object and status.
SELECT
    batch_id,
    user_id,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    CASE WHEN json_valid(body) THEN body END AS document,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.error') <> 'NULL' THEN 'error'
        WHEN json_array_length(document, '$.items') > 0 THEN 'ok'
        ELSE 'empty'
    END AS status,
    status IN ('malformed', 'error') AS failed
FROM (SELECT DISTINCT * FROM play_responses)
