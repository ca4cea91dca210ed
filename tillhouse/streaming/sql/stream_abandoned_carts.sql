SELECT customer_id, product_id, event_time AS added_at, max(quantity) AS quantity
FROM visits AS added
WHERE event_type = 'addToCart' AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND event_time + INTERVAL 24 HOUR < (SELECT max(event_time) FROM visits)
    AND NOT EXISTS (
        SELECT 1 FROM visits AS bought
        WHERE bought.event_type = 'purchase'
            AND bought.customer_id = added.customer_id AND bought.product_id = added.product_id
            AND bought.event_time BETWEEN added.event_time AND added.event_time + INTERVAL 24 HOUR
    )
GROUP BY ALL
