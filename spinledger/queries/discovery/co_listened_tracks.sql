WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS days
    FROM (SELECT DISTINCT user_id, pacific_day, track_id FROM history)
), pairs AS (
    SELECT
        a.track_id,
        b.track_id AS other_track_id,
        count(*) AS shared_days,
        count(*) / (a.days + b.days - count(*)) AS similarity
    FROM heard AS a
    JOIN heard AS b USING (user_id, pacific_day)
    WHERE a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.days, b.days
    HAVING shared_days >= 2
)
SELECT
    track_id,
    CAST(row_number() OVER best_first AS INTEGER) AS rank,
    other_track_id, shared_days, similarity
FROM pairs
WINDOW best_first AS (PARTITION BY track_id ORDER BY similarity DESC, other_track_id)
QUALIFY rank <= 10
