SELECT
    item.batch_id, item.position, item.track_id, played_at,
    element.* EXCLUDE (batch_id, position, fetched_at, track_id)
FROM valid_items AS item
LEFT JOIN feature_elements AS element
    ON element.batch_id = item.batch_id
    AND element.track_id = item.track_id
    AND fetched_at BETWEEN upload_timestamp AND upload_timestamp + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY item.batch_id, item.position
    ORDER BY fetched_at DESC, response_id DESC, element.position DESC
) = 1
