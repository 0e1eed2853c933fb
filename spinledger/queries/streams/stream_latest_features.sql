SELECT
    track_id, response_id, fetched_at,
    min(fetched_at) OVER (PARTITION BY track_id) AS first_fetched_at,
    * EXCLUDE (track_id, response_id, fetched_at, batch_id, position)
FROM feature_elements
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
