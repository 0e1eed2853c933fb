SELECT * FROM newest_features SEMI JOIN valid_items USING (track_id)
