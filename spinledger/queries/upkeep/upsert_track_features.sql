WITH actions AS (
    SELECT
        track_id,
        CASE
            WHEN newest_features.fetched_at IS NULL THEN 'inserted'
            WHEN last_elements.fetched_at > newest_features.fetched_at THEN 'updated'
            ELSE 'kept'
        END AS action
    FROM newest_features
    FULL JOIN last_elements USING (track_id)
)
SELECT * FROM actions JOIN newest_features USING (track_id) WHERE action = 'kept'
UNION ALL BY NAME
SELECT * FROM actions JOIN last_elements USING (track_id) WHERE action <> 'kept'
