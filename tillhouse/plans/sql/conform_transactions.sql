SELECT drop_name,
    CASE WHEN regexp_full_match(
        transaction_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
    ) THEN try_cast(trim(transaction_date) AS TIMESTAMP) END AS transaction_date,
    ids[1] AS transaction_id, ids[2] AS customer_id,
    customer_fname, cusomter_lname AS customer_lname, cusomter_email AS customer_email,
    ids[3] AS sales_agent_id, ids[4] AS branch_id, ids[5] AS product_id,
    product_name, product_category, offer_1, offer_2, offer_3, offer_4, offer_5,
    try_cast(regexp_extract(units, '^ *([+-]?[0-9]+)(\.0*)? *$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(unit_price) AS DECIMAL(18, 2)) END AS unit_price,
    CASE WHEN lower(trim(is_online, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(is_online, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS is_online,
    payment_method, shipping_address, bad_id
FROM raw_transactions
