WITH states AS (
    SELECT false AS is_after, NULL AS erased
    UNION ALL
    SELECT true, (SELECT user_id FROM history GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
), plays AS (
    SELECT * FROM history JOIN states ON user_id IS DISTINCT FROM erased
), amounts (is_after, store, item, amount) AS (
    SELECT is_after, 'history', strftime(played_at, '%Y-%m-%d'), count(*) FROM plays GROUP BY ALL
    UNION ALL
    SELECT is_after, 'landing', folder, count(*)
    FROM named_files JOIN states ON user_id IS DISTINCT FROM erased
    WHERE is_csv AND folder IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT is_after, 'listener_top_tracks', user_id::VARCHAR, least(count(DISTINCT track_id), 10)
    FROM plays GROUP BY ALL
    UNION ALL
    SELECT is_after, 'track_counts', track_id, count(*) FROM plays GROUP BY ALL
    UNION ALL
    SELECT is_after, 'summary', track_id, count(*) FROM plays GROUP BY is_after, track_id
    QUALIFY row_number() OVER (PARTITION BY is_after ORDER BY count(*) DESC, track_id) <= 10
    UNION ALL
    SELECT is_after, 'weekly_chart', week_start || '/' || track_id, count(*)
    FROM plays GROUP BY is_after, week_start, track_id
    QUALIFY row_number() OVER (
        PARTITION BY is_after, week_start ORDER BY count(*) DESC, track_id
    ) <= 10
)
SELECT
    store,
    item,
    coalesce(max(amount) FILTER (NOT is_after), 0) AS amount_before,
    coalesce(max(amount) FILTER (is_after), 0) AS amount_after
FROM amounts
GROUP BY store, item
