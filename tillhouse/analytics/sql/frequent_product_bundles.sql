WITH RECURSIVE total AS (SELECT count(DISTINCT basket) AS n FROM basket_items),
frequent AS (
    SELECT basket, [product_id] AS ids FROM basket_items
    UNION ALL
    SELECT basket, list_append(ids, product_id)
    FROM frequent JOIN basket_items USING (basket)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id)
        >= greatest(3, (SELECT 0.0002 * n FROM total))
)
SELECT array_to_string(ids, ',') AS products, len(ids)::INTEGER AS size, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM frequent
WHERE len(ids) > 1
GROUP BY ids
