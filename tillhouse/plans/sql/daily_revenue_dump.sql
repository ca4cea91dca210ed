SELECT sales_agent_name, products.product_name, sum(paid)::DOUBLE AS total_revenue
FROM sales JOIN products USING (product_id) JOIN agents USING (sales_agent_id)
WHERE sale_day = DATE '2024-01-15'
GROUP BY ALL
