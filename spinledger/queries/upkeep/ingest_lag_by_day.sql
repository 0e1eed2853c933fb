SELECT
    load_day,
    len(lags) AS plays,
    lags[(50 * plays + 99) // 100] AS median_lag_ms,
    lags[(95 * plays + 99) // 100] AS p95_lag_ms,
    lags[-1] AS max_lag_ms,
    len([ms FOR ms IN lags IF ms > 3600000]) AS late_plays
FROM (
    SELECT
        CAST(upload_timestamp AS DATE) AS load_day,
        list_sort(list(epoch_us(upload_timestamp) // 1000 - epoch_us(played_at) // 1000)) AS lags
    FROM history
    GROUP BY load_day
)
