SELECT DISTINCT
    customer_id, customer_fname, cusomter_lname AS customer_lname, cusomter_email AS customer_email,
    load_date::TIMESTAMP AS load_date, load_source
FROM sales_transactions
