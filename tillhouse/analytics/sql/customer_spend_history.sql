SELECT transaction_id, customer_id,
    row_number() OVER history AS sale_no,
    (sum(line_gross) OVER history)::DOUBLE AS gross_to_date,
    coalesce(sum(line_gross) OVER (
        PARTITION BY customer_id ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ), 0)::DOUBLE AS gross_prior_30_days,
    lag(transaction_date) OVER history AS previous_sale_at
FROM sales
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
