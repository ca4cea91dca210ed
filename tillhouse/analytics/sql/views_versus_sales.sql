WITH viewed AS (
    SELECT product_id, count(*) AS n
    FROM distinct_visits
    WHERE event_type = 'productView' AND date_trunc('month', event_time) = DATE '2024-05-01'
    GROUP BY ALL
), sold AS (
    SELECT product_id, count(*) FILTER (is_online) AS online, count(*) - online AS other
    FROM sales
    WHERE sale_month = DATE '2024-05-01'
    GROUP BY product_id
)
SELECT product_id, coalesce(n, 0) AS views, coalesce(online, 0) AS online_sales,
    coalesce(other, 0) AS other_sales, online_sales / n AS sales_per_view
FROM viewed FULL JOIN sold USING (product_id)
WHERE product_id IS NOT NULL
