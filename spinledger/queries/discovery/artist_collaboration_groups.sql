WITH RECURSIVE links AS (
    SELECT DISTINCT artist, unnest(artist_names) AS other
    FROM (SELECT unnest(artist_names) AS artist, artist_names FROM valid_items)
), reached AS (
    SELECT artist, artist AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (artist) WHERE origin < other
)
SELECT
    artist,
    group_name,
    count(*) OVER (PARTITION BY group_name) AS group_size,
    collaborators
FROM (SELECT artist, min(origin) AS group_name FROM reached GROUP BY artist)
JOIN (SELECT artist, count(*) - 1 AS collaborators FROM links GROUP BY artist) USING (artist)
