WITH viewed AS (
    SELECT product_id,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS period_start
    FROM visits
    WHERE event_type = 'productView' AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT period_start,
    (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, product_id))::INTEGER
        AS position,
    product_id, count(*) AS views
FROM viewed
GROUP BY period_start, product_id
QUALIFY position <= 5
