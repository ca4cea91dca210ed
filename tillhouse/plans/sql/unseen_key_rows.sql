SELECT transaction_id, transaction_date, customer_id, product_id, load_date
FROM transactions AS incoming
WHERE load_date >= DATE '2024-05-01' AND NOT EXISTS (
    SELECT 1 FROM transactions AS earlier
    WHERE earlier.load_date < DATE '2024-05-01'
        AND earlier.customer_id = incoming.customer_id AND earlier.product_id = incoming.product_id
)
