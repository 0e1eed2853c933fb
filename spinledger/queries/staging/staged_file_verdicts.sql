WITH counted AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (NOT is_sound) AS unsound
    FROM csv_records
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN NOT is_csv THEN 'ignored'
        WHEN folder IS NULL THEN 'undated'
        WHEN is_declared_header IS NOT TRUE THEN 'bad_header'
        WHEN unsound > 0 THEN 'bad_records'
        ELSE 'ok'
    END AS verdict,
    if(verdict IN ('ok', 'bad_records'), coalesce(total, 0), NULL) AS records,
    if(verdict IN ('ok', 'bad_records'), coalesce(unsound, 0), NULL) AS unsound_records
FROM named_files
LEFT JOIN csv_headers USING (file_id)
LEFT JOIN counted USING (file_id)
