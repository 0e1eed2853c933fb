SELECT
    track_id AS from_track_id,
    next_track_id AS to_track_id,
    count(*) AS transitions,
    count(DISTINCT user_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS probability
FROM ordered_plays
WHERE gap_us <= 1800000000
GROUP BY track_id, next_track_id
