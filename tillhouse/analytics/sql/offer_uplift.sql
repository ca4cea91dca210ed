SELECT offer, product_category, count(*) AS sale_count, sum(units)::BIGINT AS units,
    sum(baseline) AS expected_units, sum(units) / sum(baseline) AS uplift
FROM (
    SELECT *, avg(units) FILTER (offer IS NULL) OVER (PARTITION BY product_id) AS baseline
    FROM sales
    WHERE product_id IS NOT NULL AND units > 0
)
WHERE offer IS NOT NULL AND baseline IS NOT NULL
GROUP BY offer, product_category
