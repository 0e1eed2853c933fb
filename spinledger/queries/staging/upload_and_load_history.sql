SELECT * EXCLUDE (record_no) FROM loadable_records
