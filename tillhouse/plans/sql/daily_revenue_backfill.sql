SELECT sale_day, sales_agent_name, products.product_name,
    sum(paid)::DOUBLE AS total_revenue,
    (sum(paid) FILTER (transaction_date = sale_day))::DOUBLE AS midnight_revenue
FROM sales JOIN products USING (product_id) JOIN agents USING (sales_agent_id)
WHERE sale_day IS NOT NULL
GROUP BY ALL
