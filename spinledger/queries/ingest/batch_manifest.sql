SELECT
    * EXCLUDE (local_time),
    strftime(local_time, '%Y-%m-%d %H:%M:%S') AS latest_pacific,
    strftime(local_time, 'tracks_%Y-%m-%d_%H-%M.csv') AS file_name,
    strftime(local_time, '%Y/%m/%d/') || file_name AS landing_path
FROM (
    SELECT
        batch_id,
        user_id,
        count(*) AS plays,
        max(played_at) AS latest_played_at,
        timezone('America/Los_Angeles', timezone('UTC', latest_played_at)) AS local_time
    FROM valid_items
    GROUP BY batch_id, user_id
)
