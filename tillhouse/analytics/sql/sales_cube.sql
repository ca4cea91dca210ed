SELECT coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(sale_month) = 0 THEN 'sale_month' END,
        CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
        CASE WHEN grouping(is_online) = 0 THEN 'is_online' END
    ), ''), 'all') AS grouped_by,
    sale_month, product_category, is_online,
    count(*) AS sale_count, count(DISTINCT customer_id) AS customers,
    sum(line_gross)::DOUBLE AS gross
FROM sales
GROUP BY CUBE (sale_month, product_category, is_online)
HAVING sale_count > 0
