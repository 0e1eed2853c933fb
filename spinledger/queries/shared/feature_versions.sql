-- Each stored lookup once.
SELECT DISTINCT
    track_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, * EXCLUDE (track_id, fetched_at)
FROM track_features
