-- Per listener and play key, the item that was fetched first.
SELECT * EXCLUDE (batch_id, position, artist_names)
FROM valid_items
QUALIFY row_number() OVER (
    PARTITION BY user_id, unique_id ORDER BY upload_timestamp, batch_id, position
) = 1
