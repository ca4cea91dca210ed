SELECT *
FROM (SELECT product_id, sum(amount)::DOUBLE AS total_sales_amount FROM sales GROUP BY ALL)
JOIN products USING (product_id)
