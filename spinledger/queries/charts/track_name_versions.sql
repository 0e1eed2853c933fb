WITH sightings AS (
    SELECT track_id, track_name, artists, upload_timestamp AS valid_from
    FROM history
    QUALIFY row_number() OVER (
        PARTITION BY track_id, upload_timestamp ORDER BY track_name DESC, artists DESC
    ) = 1
), changes AS (
    SELECT *
    FROM sightings
    QUALIFY [track_name, artists] IS DISTINCT FROM
        lag([track_name, artists]) OVER (PARTITION BY track_id ORDER BY valid_from)
)
SELECT
    track_id,
    CAST(row_number() OVER in_order AS INTEGER) AS version,
    track_name, artists, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY track_id ORDER BY valid_from)
