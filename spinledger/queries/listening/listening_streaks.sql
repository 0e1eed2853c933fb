WITH days AS (
    SELECT
        *, pacific_day - CAST(rank() OVER (PARTITION BY user_id ORDER BY pacific_day) AS INT) AS run
    FROM (SELECT DISTINCT user_id, pacific_day FROM history)
), runs AS (
    SELECT user_id, count(*) AS length, min(pacific_day) AS first_day, max(pacific_day) AS last_day
    FROM days
    GROUP BY user_id, run
)
SELECT
    user_id,
    CAST(sum(length) AS BIGINT) AS active_days,
    count(*) AS streaks,
    max(length) AS longest_days,
    first(first_day ORDER BY length DESC, first_day) AS longest_start,
    first(last_day ORDER BY length DESC, first_day) AS longest_end
FROM runs
GROUP BY user_id
