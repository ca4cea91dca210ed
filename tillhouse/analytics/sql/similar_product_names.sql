WITH names AS (
    SELECT product_id, first(product_name ORDER BY load_date, product_name) AS name
    FROM sales_transactions
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY product_id
), words AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (
        SELECT DISTINCT product_id, lower(unnest(regexp_extract_all(name, '[\pL\pN]+'))) AS word
        FROM names
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM words AS a JOIN words AS b ON a.word = b.word AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING similarity >= 0.75
