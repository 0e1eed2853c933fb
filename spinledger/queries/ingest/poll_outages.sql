WITH numbered AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        place - row_number() OVER by_outcome AS run,
        lead(fetched_at) OVER in_order AS next_poll_at
    FROM decoded_polls
    WINDOW
        in_order AS (PARTITION BY user_id ORDER BY fetched_at, batch_id),
        by_outcome AS (PARTITION BY user_id, failed ORDER BY fetched_at, batch_id)
)
SELECT
    user_id,
    first(batch_id ORDER BY place) AS first_batch_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at,
    count(*) AS failed_polls,
    last(next_poll_at ORDER BY place) AS recovered_at
FROM numbered
WHERE failed
GROUP BY user_id, run
