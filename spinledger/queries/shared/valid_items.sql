-- The items that have all required columns, as plays.
SELECT
    batch_id,
    position,
    user_id,
    track_id,
    track_name,
    coalesce(array_to_string(artist_names, ', '), '') AS artists,
    played_at,
    duration_ms,
    CASE WHEN duration_ms >= 0
        THEN printf('%d:%02d', duration_ms // 60000, duration_ms // 1000 % 60)
    END AS track_duration,
    track_url,
    fetched_at AS upload_timestamp,
    track_id || regexp_replace(raw_played_at, '[^0-9A-Za-z]', '', 'g') AS unique_id,
    artist_names
FROM poll_items
WHERE track_id IS NOT NULL
  AND track_name IS NOT NULL
  AND artist_names IS NOT NULL
  AND played_at IS NOT NULL
