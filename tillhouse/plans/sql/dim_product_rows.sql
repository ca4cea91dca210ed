SELECT DISTINCT
    product_id, product_name, product_category, load_date::TIMESTAMP AS load_date, load_source
FROM sales_transactions
