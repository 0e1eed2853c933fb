SELECT
    folder,
    count(*) FILTER (NOT is_expired) AS kept_files,
    CAST(sum(if(is_expired, 0, strlen(content))) AS BIGINT) AS kept_bytes,
    count(*) FILTER (is_expired) AS expired_files,
    CAST(sum(if(is_expired, strlen(content), 0)) AS BIGINT) AS expired_bytes
FROM (
    SELECT
        *,
        epoch_us(written_at) <= epoch_us(TIMESTAMP '2024-12-02' - INTERVAL 14 DAY) AS is_expired
    FROM named_files
    WHERE is_csv AND folder IS NOT NULL
)
GROUP BY folder
