WITH viewed AS (
    SELECT customer_id, product_id, min(event_time) AS viewed_at
    FROM visits
    WHERE event_type = 'productView'
        AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), carted AS (
    SELECT customer_id, product_id,
        min(event_time) FILTER (event_type = 'addToCart' AND event_time >= viewed_at) AS carted_at
    FROM viewed JOIN visits USING (customer_id, product_id)
    GROUP BY ALL
), bought AS (
    SELECT customer_id, product_id, carted_at,
        min(event_time) FILTER (event_type = 'purchase' AND event_time >= carted_at) AS bought_at
    FROM carted JOIN visits USING (customer_id, product_id)
    GROUP BY ALL
)
SELECT product_id, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
    buyers / viewers AS conversion
FROM bought
GROUP BY product_id
