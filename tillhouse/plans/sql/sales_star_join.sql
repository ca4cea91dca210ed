SELECT transaction_id, sales_agent_name, products.product_name,
    paid AS total_paid_price_after_discount, transaction_date
FROM sales JOIN products USING (product_id) JOIN agents USING (sales_agent_id)
