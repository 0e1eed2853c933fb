SELECT
    user_id,
    * EXCLUDE (user_id, pacific_time, pacific_day, week_start),
    count(*) OVER play AS copies
FROM history
WINDOW play AS (PARTITION BY user_id, track_id, played_at)
QUALIFY row_number() OVER (play ORDER BY upload_timestamp, unique_id) = 1
