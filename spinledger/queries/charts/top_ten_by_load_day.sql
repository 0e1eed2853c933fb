WITH daily AS (
    SELECT CAST(upload_timestamp AS DATE) AS day, track_id, count(*) AS plays
    FROM history
    GROUP BY ALL
)
SELECT
    load_day,
    CAST(row_number() OVER chart AS INTEGER) AS rank,
    track_id,
    CAST(sum(plays) AS BIGINT) AS times_played
FROM (SELECT DISTINCT day AS load_day FROM daily)
JOIN daily ON day <= load_day
GROUP BY load_day, track_id
WINDOW chart AS (PARTITION BY load_day ORDER BY sum(plays) DESC, track_id)
QUALIFY rank <= 10
