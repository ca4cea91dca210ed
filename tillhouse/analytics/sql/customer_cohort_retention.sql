WITH kept AS (
    SELECT customer_id, sale_month, min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales
    WHERE customer_id IS NOT NULL AND sale_day >= DATE '2023-12-01'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM kept GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_after,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM kept JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_after, cohort_size
