SELECT * EXCLUDE (batch_id) FROM feature_elements
