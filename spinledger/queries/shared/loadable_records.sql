-- The records of the files that load as a whole.
SELECT csv_records.* EXCLUDE (is_usable, is_sound)
FROM csv_records
JOIN csv_headers USING (file_id)
JOIN named_files USING (file_id)
WHERE is_declared_header AND folder IS NOT NULL
QUALIFY bool_and(is_sound) OVER (PARTITION BY file_id)
