SELECT (row_number() OVER (ORDER BY total DESC, product_id))::INTEGER AS position,
    product_id, product_name, total::DOUBLE AS total_sales_amount
FROM (SELECT product_id, sum(amount) AS total FROM sales GROUP BY ALL)
JOIN products USING (product_id)
WHERE total IS NOT NULL
QUALIFY position <= 20
