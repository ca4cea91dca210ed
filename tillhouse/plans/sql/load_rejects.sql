WITH compared AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (load_date, load_source, delivery_no))) AS content
    FROM deliveries
)
SELECT * EXCLUDE (delivery_no, content),
    CASE WHEN transaction_id IS NULL THEN 'null_key'
        WHEN content IS NOT DISTINCT FROM
            first(content) OVER (PARTITION BY transaction_id ORDER BY delivery_no) THEN 'resent'
        ELSE 'conflict'
    END AS reason
FROM compared
QUALIFY transaction_id IS NULL OR delivery_no > 1
