WITH usual AS (
    SELECT product_id, median(unit_price::DECIMAL(30, 3)) AS middle
    FROM sales
    GROUP BY product_id
    HAVING count(unit_price) >= 5 AND middle > 0
)
SELECT transaction_id, product_id, unit_price, middle::DOUBLE AS median_price,
    CASE WHEN unit_price > 5 * middle THEN 'high'
        WHEN 5 * unit_price::DECIMAL(30, 2) < middle THEN 'low' END AS direction
FROM sales JOIN usual USING (product_id)
WHERE direction IS NOT NULL
