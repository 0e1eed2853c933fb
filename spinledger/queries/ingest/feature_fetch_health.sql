WITH outcomes AS (
    SELECT
        CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_day,
        CASE WHEN json_valid(body) THEN body END AS document,
        json_type(document) IS DISTINCT FROM 'OBJECT' AS is_malformed,
        coalesce(json_type(document, '$.error') <> 'NULL', false) AS is_refused,
        CASE WHEN NOT is_refused THEN json_extract(document, '$.audio_features[*]') END AS found
    FROM (SELECT DISTINCT * FROM feature_responses)
)
SELECT
    fetch_day,
    count(*) AS requests,
    count(*) FILTER (is_refused) AS refused,
    count(*) FILTER (is_malformed) AS malformed,
    CAST(coalesce(sum(len(found)), 0) AS BIGINT) AS entries,
    CAST(coalesce(sum(len([
        entry FOR entry IN found IF json_type(entry, '$.id') IS DISTINCT FROM 'VARCHAR'
    ])), 0) AS BIGINT) AS unknown_entries
FROM outcomes
GROUP BY fetch_day
