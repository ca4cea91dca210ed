SELECT customer_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    round(coalesce(sum(finite_amount) FILTER (event_type = 'purchase'), 0), 2) AS spend,
    last(product_id ORDER BY event_time, product_id)
        FILTER (event_type = 'productView' AND product_id IS NOT NULL) AS last_viewed_product
FROM visits
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY customer_id
