WITH kept AS (
    SELECT product_category, product_id, unit_price, ln(unit_price) AS x, ln(units) AS y,
        median(unit_price::DECIMAL(30, 3)) OVER (PARTITION BY product_category, product_id)
            AS middle
    FROM sales
    WHERE product_id IS NOT NULL AND product_category IS NOT NULL AND units > 0 AND unit_price > 0
    QUALIFY unit_price BETWEEN 0.5 * middle AND 2 * middle
), centred AS (
    SELECT product_category, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy,
        unit_price > min(unit_price) OVER product AS varies
    FROM kept
    WINDOW product AS (PARTITION BY product_category, product_id)
)
SELECT product_category, count(*) AS sale_count,
    CASE WHEN bool_or(varies) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY product_category
