SELECT transaction_id, transaction_date, is_online, payment_method, shipping_address,
    load_date::TIMESTAMP AS load_date, load_source, customer_id, sales_agent_id, branch_id,
    product_id, offer, units, unit_price, paid AS total_paid_price_after_discount
FROM sales
WHERE is_online
