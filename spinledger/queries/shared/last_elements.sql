-- Each track's measures from the last response that mentions it.
SELECT track_id, * EXCLUDE (track_id, batch_id, response_id, position)
FROM feature_elements
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
