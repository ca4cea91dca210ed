SELECT DISTINCT ON (returned.transaction_id)
    returned.transaction_id, returned.customer_id, returned.product_id,
    bought.transaction_id AS purchase_id,
    (returned.sale_day - bought.sale_day)::INTEGER AS days_kept,
    returned.unit_price > bought.unit_price AS overpaid
FROM (FROM sales WHERE units < 0) AS returned
LEFT JOIN (FROM sales WHERE units > 0) AS bought
    ON bought.customer_id = returned.customer_id AND bought.product_id = returned.product_id
        AND bought.transaction_date <= returned.transaction_date
ORDER BY bought.transaction_date DESC, bought.transaction_id DESC
