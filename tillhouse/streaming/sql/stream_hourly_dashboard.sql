SELECT date_trunc('hour', event_time) AS hour_start, eventType, count(*) AS events,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    round(coalesce(sum(totalAmount), 0), 2) AS amount
FROM messages
WHERE event_time IS NOT NULL
GROUP BY hour_start, eventType
