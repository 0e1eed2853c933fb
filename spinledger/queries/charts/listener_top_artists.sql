WITH first_items AS (
    SELECT *
    FROM valid_items
    QUALIFY row_number() OVER (
        PARTITION BY user_id, track_id, played_at ORDER BY upload_timestamp, batch_id, position
    ) = 1
)
SELECT
    user_id,
    CAST(row_number() OVER chart AS INTEGER) AS rank,
    artist,
    count(*) AS plays,
    count(DISTINCT track_id) AS tracks
FROM (SELECT user_id, track_id, unnest(list_distinct(artist_names)) AS artist FROM first_items)
GROUP BY user_id, artist
WINDOW chart AS (PARTITION BY user_id ORDER BY count(*) DESC, artist)
QUALIFY rank <= 10
