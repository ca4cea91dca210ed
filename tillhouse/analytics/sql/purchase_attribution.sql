WITH credited AS (
    SELECT *, (
        SELECT first(seen.metadata.source ORDER BY seen.event_time DESC, seen.metadata.source)
        FROM visits AS seen
        WHERE seen.event_type = 'productView' AND seen.customer_id = bought.customer_id
            AND seen.metadata.source IS NOT NULL
            AND seen.event_time BETWEEN bought.event_time - INTERVAL 168 HOUR AND bought.event_time
    ) AS source
    FROM distinct_visits AS bought
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT event_time::DATE AS purchase_day, source, count(*) AS purchases,
    round(coalesce(sum(finite_amount), 0), 2) AS revenue
FROM credited
GROUP BY ALL
