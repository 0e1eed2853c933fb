-- Each track's newest stored lookup.
SELECT *
FROM feature_versions
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1
