SELECT 'fact_sales' AS relation, count(*) AS row_count FROM sales
UNION ALL SELECT 'dim_sales', count(*) FROM sales
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_agent', count(*) FROM agents
UNION ALL SELECT 'star_join', count(*)
FROM sales JOIN products USING (product_id) JOIN agents USING (sales_agent_id)
