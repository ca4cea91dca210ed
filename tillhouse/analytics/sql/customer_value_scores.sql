WITH customers AS (
    SELECT customer_id, (DATE '2024-06-01' - max(sale_day))::INTEGER AS recency_days,
        count(DISTINCT sale_day) AS purchase_days, sum(line_gross) AS total, count(*) OVER () AS n
    FROM sales
    WHERE customer_id IS NOT NULL AND sale_day < DATE '2024-06-01'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, purchase_days, total::DOUBLE AS gross,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INTEGER AS spend_score
FROM customers
