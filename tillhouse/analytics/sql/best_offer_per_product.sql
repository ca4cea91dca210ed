SELECT product_id, offer, count(*) AS redemptions,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM sales
WHERE product_id IS NOT NULL AND offer IS NOT NULL
GROUP BY product_id, offer
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, offer) = 1
