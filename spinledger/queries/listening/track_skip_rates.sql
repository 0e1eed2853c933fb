SELECT
    track_id,
    count(*) AS plays,
    count(was_skipped) AS judged,
    count(*) FILTER (was_skipped) AS skipped,
    skipped / nullif(judged, 0) AS skip_rate
FROM ordered_plays
GROUP BY track_id
