SELECT
    batch_id,
    string_agg(track_id, ',' ORDER BY earliest, track_id) AS track_ids,
    count(*) AS track_count
FROM (SELECT batch_id, track_id, min(played_at) AS earliest FROM valid_items GROUP BY ALL)
GROUP BY batch_id
