SELECT
    batch_id, position, user_id, track_id, raw_played_at,
    concat_ws(
        ',',
        if(track_id IS NULL, 'track_id', NULL),
        if(track_name IS NULL, 'track_name', NULL),
        if(artist_names IS NULL, 'artists', NULL),
        if(played_at IS NULL, 'played_at', NULL)
    ) AS missing
FROM poll_items
WHERE missing <> ''
