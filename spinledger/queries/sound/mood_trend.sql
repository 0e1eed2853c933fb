SELECT
    user_id,
    pacific_day AS play_day,
    count(*) OVER (PARTITION BY user_id, pacific_day) AS plays,
    count(*) OVER last_week AS window_plays,
    avg(valence) FILTER (isfinite(valence)) OVER last_week AS mean_valence,
    avg(energy) FILTER (isfinite(energy)) OVER last_week AS mean_energy
FROM history
WINDOW last_week AS (PARTITION BY user_id ORDER BY pacific_day RANGE INTERVAL 6 DAY PRECEDING)
QUALIFY row_number() OVER (PARTITION BY user_id, pacific_day) = 1
