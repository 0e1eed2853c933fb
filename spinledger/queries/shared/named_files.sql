-- The staged files with what their names say.
SELECT
    *,
    ends_with(file_name, '.csv') AS is_csv,
    replace(nullif(regexp_extract(file_name, '\d{4}-\d\d-\d\d'), ''), '-', '/') AS folder
FROM staged_files
