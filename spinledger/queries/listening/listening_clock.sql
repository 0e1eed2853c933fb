WITH zones AS (
    SELECT user_id, time_zone
    FROM listeners
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), local_plays AS (
    SELECT
        *, timezone(coalesce(time_zone, 'America/Los_Angeles'), timezone('UTC', played_at)) AS clock
    FROM history
    LEFT JOIN zones USING (user_id)
)
SELECT
    CAST(isodow(clock) AS INTEGER) AS weekday,
    CAST(hour(clock) AS INTEGER) AS hour,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    avg(energy) FILTER (isfinite(energy)) AS mean_energy
FROM local_plays
GROUP BY ALL
