-- The valid items that were played after their listener's cursor.
SELECT valid_items.* EXCLUDE (artist_names)
FROM valid_items
LEFT JOIN latest_plays USING (user_id)
WHERE epoch_us(played_at) // 1000 > coalesce(latest_ms, 1722556800010)
