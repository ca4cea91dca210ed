SELECT DISTINCT customer_id, event_time AS alert_time, count(*) OVER burst AS purchases,
    round(coalesce(sum(finite_amount) OVER burst, 0), 2) AS amount
FROM distinct_visits
WHERE event_type = 'purchase' AND customer_id IS NOT NULL AND event_time IS NOT NULL
WINDOW burst AS (PARTITION BY customer_id ORDER BY event_time RANGE INTERVAL 10 MINUTE PRECEDING)
QUALIFY purchases >= 3
