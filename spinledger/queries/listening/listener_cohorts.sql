WITH active AS (
    SELECT DISTINCT user_id, week_start, min(week_start) OVER (PARTITION BY user_id) AS cohort_week
    FROM history
), grid AS (
    SELECT
        cohort_week,
        count(DISTINCT user_id) AS cohort_size,
        unnest(generate_series(((SELECT max(week_start) FROM active) - cohort_week) // 7)) AS later
    FROM active
    GROUP BY cohort_week
)
SELECT
    grid.cohort_week,
    CAST(later AS INTEGER) AS weeks_since,
    cohort_size,
    count(user_id) AS active_listeners,
    count(user_id) / cohort_size AS retention
FROM grid
LEFT JOIN active
    ON active.cohort_week = grid.cohort_week AND week_start - active.cohort_week = 7 * later
GROUP BY grid.cohort_week, later, cohort_size
