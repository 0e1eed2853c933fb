SELECT * EXCLUDE (record_no, is_usable, is_sound) FROM csv_records WHERE is_usable
