-- Every field of the staged CSV files. Record 0 is the header.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT
            file_id,
            regexp_extract_all(content || chr(10), '("([^"]|"")*("|$))?[^,\n]*(,|\n|$)') AS found
        FROM named_files
        WHERE is_csv
    )
), lines AS (
    SELECT
        *,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line,
        regexp_replace(token, '(,|\r?\n)$', '') AS raw
    FROM tokens
    WHERE token <> ''
), filled AS (
    SELECT * FROM lines QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1
)
SELECT
    file_id,
    dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
    row_number() OVER (PARTITION BY file_id, line ORDER BY place) AS field_no,
    regexp_full_match(token, '"([^"]|"")*') AS is_unclosed,
    nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '') AS text
FROM filled
