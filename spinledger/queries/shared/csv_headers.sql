-- The column names of each staged CSV file.
SELECT
    file_id,
    list(text ORDER BY field_no) AS names,
    names IS NOT DISTINCT FROM [
        'track_id', 'track_name', 'artists', 'played_at', 'duration_ms', 'track_duration',
        'track_url', 'upload_timestamp', 'unique_id', 'danceability', 'energy', 'key', 'loudness',
        'mode', 'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
        'time_signature'
    ] AS is_declared_header
FROM csv_cells
WHERE record_no = 0
GROUP BY file_id
