WITH daily AS (
    SELECT DISTINCT ON (transaction_id, load_date) *
    FROM sales_transactions
    WHERE transaction_id IS NOT NULL
    ORDER BY ALL NULLS FIRST
)
SELECT transaction_id,
    last(product_id ORDER BY load_date) AS product_id,
    last(units ORDER BY load_date) AS units,
    last(unit_price ORDER BY load_date) AS unit_price,
    max(load_date) AS load_date,
    count(*) AS deliveries,
    first((units, unit_price) ORDER BY load_date)
        IS DISTINCT FROM last((units, unit_price) ORDER BY load_date) AS corrected
FROM daily
GROUP BY transaction_id
