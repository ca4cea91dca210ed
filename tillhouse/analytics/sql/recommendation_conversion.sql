WITH clicks AS (
    SELECT *, EXISTS (
        SELECT 1 FROM visits AS bought
        WHERE bought.event_type = 'purchase' AND bought.customer_id = click.customer_id
            AND bought.product_id = click.recommended_product_id
            AND bought.event_time BETWEEN click.event_time AND click.event_time + INTERVAL 24 HOUR
    ) AS converts
    FROM distinct_visits AS click
    WHERE event_type = 'recommendationClick' AND customer_id IS NOT NULL
        AND recommended_product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_time::DATE AS click_day, algorithm, count(*) AS click_count,
    count(*) FILTER (converts) AS converted, converted / click_count AS conversion
FROM clicks
GROUP BY click_day, algorithm
