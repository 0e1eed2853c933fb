SELECT * EXCLUDE (fetched_at)
FROM items_after_cursor
LEFT JOIN last_elements USING (track_id)
