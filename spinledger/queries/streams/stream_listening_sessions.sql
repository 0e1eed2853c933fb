WITH paused AS (
    SELECT *, played_at - lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) AS pause
    FROM (SELECT DISTINCT user_id, track_id, played_at FROM valid_items)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY played_at) AS session
    FROM paused
)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS last_played_at, count(*) AS plays
FROM numbered
GROUP BY user_id, session
