SELECT event_date, eventType, count(*) AS events, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (
    SELECT *, event_time::DATE AS event_date
    FROM messages
    QUALIFY row_number() OVER (PARTITION BY payload) = 1
        OR (event_date BETWEEN DATE '2024-05-10' AND DATE '2024-05-20') IS NOT TRUE
)
GROUP BY event_date, eventType
