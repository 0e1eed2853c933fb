SELECT
    batch_id, position, item.track_id, played_at,
    version.fetched_at AS features_at,
    version.* EXCLUDE (track_id, fetched_at)
FROM valid_items AS item
ASOF LEFT JOIN feature_versions AS version
    ON item.track_id = version.track_id AND item.upload_timestamp >= version.fetched_at
