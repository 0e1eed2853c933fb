SELECT * EXCLUDE (artist_names) FROM valid_items
