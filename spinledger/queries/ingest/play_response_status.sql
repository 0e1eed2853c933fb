SELECT
    batch_id, user_id, status,
    CAST(if(status = 'ok', json_array_length(document, '$.items'), 0) AS BIGINT) AS item_count,
    CASE WHEN json_type(document, '$.error.status') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(document ->> '$.error.status' AS INTEGER)
    END AS error_status
FROM decoded_polls
