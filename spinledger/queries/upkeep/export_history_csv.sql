SELECT
    * EXCLUDE (pacific_time, pacific_day, week_start),
    max(pacific_day) OVER (PARTITION BY user_id, upload_timestamp) AS landing_day
FROM history
