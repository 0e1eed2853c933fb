SELECT
    level,
    period,
    count(*) AS plays,
    CAST(sum(coalesce(duration_ms, 0)) AS BIGINT) AS total_duration_ms,
    count(DISTINCT user_id) AS listeners,
    count(DISTINCT track_id) AS tracks
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'all']) AS level,
        unnest([strftime(pacific_day, '%Y-%m-%d'), strftime(pacific_day, '%Y-%m'), 'all']) AS period
    FROM history
)
GROUP BY level, period
