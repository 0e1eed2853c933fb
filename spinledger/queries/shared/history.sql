-- The history, with each play's time and date on Pacific clocks.
SELECT
    *,
    timezone('America/Los_Angeles', timezone('UTC', played_at)) AS pacific_time,
    CAST(pacific_time AS DATE) AS pacific_day,
    CAST(date_trunc('week', pacific_time) AS DATE) AS week_start
FROM (
    SELECT * REPLACE (
        make_timestamp(epoch_us(played_at)) AS played_at,
        make_timestamp(epoch_us(upload_timestamp)) AS upload_timestamp
    )
    FROM play_history
)
