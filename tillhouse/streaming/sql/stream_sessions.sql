WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
        + INTERVAL 30 MINUTE AS after_gap
    FROM visits
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM gaps
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, count(*) FILTER (event_type = 'productView') AS views,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY customer_id, visit
