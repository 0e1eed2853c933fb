SELECT
    file_id,
    user_id,
    folder || '/' || file_name AS landing_path,
    if(folder IS NULL, NULL, strlen(content)) AS landed_bytes,
    if(folder IS NULL, NULL, count(*) OVER (PARTITION BY user_id, file_name)) AS same_path_files
FROM named_files
WHERE is_csv
