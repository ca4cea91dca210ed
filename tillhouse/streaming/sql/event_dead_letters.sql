SELECT partition_id, message_offset,
    CASE WHEN payload IS NULL OR regexp_full_match(text, '\s*') THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN (json_type(body, '$.quantity') <> 'NULL' AND quantity IS NULL)
            OR (json_type(body, '$.totalAmount') <> 'NULL' AND totalAmount IS NULL)
            OR json_type(body, '$.metadata') NOT IN ('NULL', 'OBJECT') THEN 'bad_field'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN coalesce(eventType, '')
            NOT IN ('productView', 'addToCart', 'purchase', 'recommendationClick')
            THEN 'unknown_type'
    END AS reason
FROM messages
WHERE reason IS NOT NULL
