WITH songs AS (
    SELECT
        track_id,
        first(track_id) OVER (
            PARTITION BY
                nfc_normalize(lower(trim(track_name, ' '))),
                nfc_normalize(lower(trim(artists, ' ')))
            ORDER BY rank
        ) AS lead_track_id
    FROM ranked_tracks
)
SELECT
    lead_track_id,
    count(DISTINCT track_id) AS releases,
    count(*) AS times_played,
    count(DISTINCT user_id) AS listeners
FROM history
JOIN songs USING (track_id)
GROUP BY lead_track_id
