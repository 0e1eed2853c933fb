SELECT
    file_id,
    user_id,
    count(*) AS rows_loaded,
    min(played_at) AS first_played_at,
    max(played_at) AS last_played_at
FROM loadable_records
GROUP BY file_id, user_id
