-- Terms that the specifications share. Timestamps come out without a zone and mean UTC.
WITH transactions AS (
    SELECT * REPLACE (timezone('UTC', transaction_date) AS transaction_date)
    FROM sales_transactions
),
-- The distinct rows of the transaction feed, numbered within their transaction.
deliveries AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY load_date, transaction_date NULLS FIRST, customer_id NULLS FIRST,
            customer_fname NULLS FIRST, cusomter_lname NULLS FIRST, cusomter_email NULLS FIRST,
            sales_agent_id NULLS FIRST, branch_id NULLS FIRST, product_id NULLS FIRST,
            product_name NULLS FIRST, product_category NULLS FIRST, offer_1 NULLS FIRST,
            offer_2 NULLS FIRST, offer_3 NULLS FIRST, offer_4 NULLS FIRST, offer_5 NULLS FIRST,
            units NULLS FIRST, unit_price NULLS FIRST, is_online NULLS FIRST,
            payment_method NULLS FIRST, shipping_address NULLS FIRST, load_source
    ) AS delivery_no
    FROM (
        SELECT DISTINCT * REPLACE (
            nullif(customer_fname, '') AS customer_fname,
            nullif(cusomter_lname, '') AS cusomter_lname,
            nullif(cusomter_email, '') AS cusomter_email,
            nullif(product_name, '') AS product_name,
            nullif(product_category, '') AS product_category,
            nullif(payment_method, '') AS payment_method,
            nullif(shipping_address, '') AS shipping_address
        )
        FROM transactions
    )
),
sales AS (
    SELECT *,
        CASE WHEN offer_1 THEN '1' WHEN offer_2 THEN '2' WHEN offer_3 THEN '3'
            WHEN offer_4 THEN '4' WHEN offer_5 THEN '5' END AS offer,
        (unit_price::DECIMAL(30, 2) * CASE offer WHEN '1' THEN 0.15 WHEN '2' THEN 0.25
            WHEN '3' THEN 0.35 WHEN '4' THEN 0.45 WHEN '5' THEN 0.50 ELSE 1.00 END
        )::DECIMAL(20, 4) AS paid,
        units * unit_price::DECIMAL(28, 2) AS amount,
        coalesce(amount, 0) AS line_gross,
        transaction_date::DATE AS sale_day,
        date_trunc('month', transaction_date)::DATE AS sale_month
    FROM deliveries
    WHERE transaction_id IS NOT NULL AND delivery_no = 1
),
products AS (
    SELECT DISTINCT ON (product_id)
        product_id, product_name, product_category, load_date::TIMESTAMP AS load_date, load_source
    FROM sales
    WHERE product_id IS NOT NULL
    ORDER BY load_date, product_name NULLS FIRST, product_category NULLS FIRST, load_source
),
agents AS (
    SELECT DISTINCT ON (sales_person_id)
        sales_person_id AS sales_agent_id, nullif(name, '') AS sales_agent_name
    FROM sales_agents
    WHERE sales_person_id IS NOT NULL
    ORDER BY load_date, sales_agent_name NULLS FIRST
),
basket_items AS (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY customer_id, branch_id, transaction_date) AS basket, product_id
    FROM sales
    WHERE customer_id IS NOT NULL AND branch_id IS NOT NULL AND product_id IS NOT NULL
        AND transaction_date <> sale_day
),
-- Raw transactions with their drop's number and their five ids as numbers.
raw_transactions AS (
    SELECT *,
        try_cast(regexp_extract(drop_name, '[0-9]+$') AS BIGINT) AS drop_no,
        [transaction_id, customer_id, sales_agent_id, branch_id, product_id] AS id_texts,
        [try_cast(regexp_extract(id, '^ *([+-]?[0-9]+)(\.0*)? *$', 1) AS BIGINT) FOR id IN id_texts]
            AS ids,
        len([id FOR id IN id_texts IF trim(id, ' ') <> '']) > list_count(ids) AS bad_id
    FROM drop_transactions
),
visits AS (
    SELECT * REPLACE (timezone('UTC', event_time) AS event_time),
        CASE WHEN isfinite(total_amount) THEN total_amount END AS finite_amount
    FROM shop_events
),
distinct_visits AS (SELECT DISTINCT * FROM visits),
payloads AS (
    SELECT * REPLACE (timezone('UTC', broker_time) AS broker_time),
        try(decode(payload)) AS text,
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END
            AS body
    FROM topic_messages
),
messages AS (
    SELECT *,
        body ->> 'eventType' AS eventType,
        body ->> 'customerId' AS customerId,
        body ->> 'productId' AS productId,
        CASE WHEN json_type(body, '$.quantity') LIKE '%BIGINT'
            THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(body, '$.totalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'totalAmount' AS DOUBLE) END AS totalAmount,
        CASE WHEN regexp_matches(body ->> 'timestamp', '^\d{4}-\d\d-\d\d($|[T ]([01]\d|2[0-3]):)')
            THEN timezone('UTC', try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)) END AS event_time
    FROM payloads
)
