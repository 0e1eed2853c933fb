WITH stored AS (
    SELECT user_id, upload_timestamp, false AS is_added FROM history
    UNION ALL
    SELECT user_id, min(upload_timestamp), true
    FROM loadable_records
    ANTI JOIN history USING (user_id, unique_id)
    GROUP BY user_id, unique_id
)
SELECT
    user_id,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after,
    max(upload_timestamp) AS last_upload
FROM stored
GROUP BY user_id
