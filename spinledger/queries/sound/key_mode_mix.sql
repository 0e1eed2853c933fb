SELECT
    CAST(if(key BETWEEN 0 AND 11, key, -1) AS INTEGER) AS pitch_class,
    CASE mode WHEN 1 THEN 'major' WHEN 0 THEN 'minor' ELSE 'unknown' END AS mode_name,
    count(*) AS plays,
    count(DISTINCT track_id) AS tracks,
    count(*) / sum(count(*)) OVER () AS share,
    median(tempo) FILTER (isfinite(tempo) AND tempo > 0) AS median_tempo
FROM history
GROUP BY pitch_class, mode_name
