SELECT sales_agent_name, products.product_name, sum(paid)::DOUBLE AS total_revenue
FROM sales JOIN products USING (product_id) JOIN agents USING (sales_agent_id)
WHERE transaction_date = TIMESTAMP '2024-01-15 00:00:00'
GROUP BY ALL
