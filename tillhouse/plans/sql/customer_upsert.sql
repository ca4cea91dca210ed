SELECT customer_id,
    last(customer_fname ORDER BY load_date, transaction_date NULLS FIRST, customer_fname)
        FILTER (customer_fname IS NOT NULL) AS customer_fname,
    last(cusomter_lname ORDER BY load_date, transaction_date NULLS FIRST, cusomter_lname)
        FILTER (cusomter_lname IS NOT NULL) AS customer_lname,
    last(cusomter_email ORDER BY load_date, transaction_date NULLS FIRST, cusomter_email)
        FILTER (cusomter_email IS NOT NULL) AS customer_email,
    min(load_date) AS first_load, max(load_date) AS last_load
FROM sales_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
