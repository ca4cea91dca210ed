SELECT DISTINCT ON (customer_id)
    customer_id, customer_fname, cusomter_lname AS customer_lname, cusomter_email AS customer_email,
    load_date::TIMESTAMP AS load_date, load_source
FROM sales_transactions
WHERE customer_id IS NOT NULL
ORDER BY load_date < DATE '2024-03-01', load_date, customer_fname NULLS FIRST,
    customer_lname NULLS FIRST, customer_email NULLS FIRST, load_source
