SELECT eventType, customerId, productId, event_time AS "timestamp",
    body ->> '$.metadata.category' AS category,
    body ->> '$.metadata.source' AS source,
    coalesce(quantity, 0) AS quantity,
    coalesce(totalAmount, 0)::FLOAT AS totalAmount,
    coalesce(body ->> 'paymentMethod', '') AS paymentMethod,
    coalesce(body ->> 'recommendedProductId', '') AS recommendedProductId,
    coalesce(body ->> 'algorithm', '') AS algorithm,
    event_time::DATE AS event_date, hour(event_time)::INTEGER AS event_hour
FROM messages
