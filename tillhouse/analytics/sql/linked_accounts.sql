WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        'e-mail ' || nullif(lower(trim(cusomter_email, ' ')), ''),
        'address ' || nullif(lower(trim(shipping_address, ' ')), '')
    ]) AS contact
    FROM sales_transactions
    WHERE customer_id IS NOT NULL
), reachable AS (
    SELECT customer_id, customer_id AS other FROM contacts
    UNION
    SELECT reachable.customer_id, b.customer_id
    FROM reachable
    JOIN contacts AS a ON a.customer_id = reachable.other
    JOIN contacts AS b ON b.contact = a.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
