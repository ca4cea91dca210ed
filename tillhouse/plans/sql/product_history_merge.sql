WITH votes AS (
    SELECT product_id, load_date, product_name, product_category, count(*) AS row_count
    FROM sales_transactions
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT DISTINCT ON (product_id, load_date) *, [product_name, product_category] AS state
    FROM votes
    ORDER BY row_count DESC, product_name NULLS FIRST, product_category NULLS FIRST
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY load_date)
)
SELECT product_id, (row_number() OVER timeline)::INTEGER AS version, product_name, product_category,
    load_date AS valid_from, lead(load_date) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY product_id ORDER BY load_date)
