WITH purchases AS (
    SELECT partition_id, message_offset,
        try_cast(regexp_extract(customerId, '^[0-9]+$') AS BIGINT) AS customer_id,
        try_cast(regexp_extract(productId, '^[0-9]+$') AS BIGINT) AS product_id,
        totalAmount AS total_amount
    FROM messages
    WHERE eventType = 'purchase'
)
SELECT purchases.*, product_name, product_category,
    coalesce(customer_id IN (SELECT customer_id FROM sales), false) AS known_customer
FROM purchases LEFT JOIN products USING (product_id)
