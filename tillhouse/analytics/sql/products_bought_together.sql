WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS frequency FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT basket) FROM basket_items) / (a.frequency * b.frequency)
        AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.frequency, b.frequency
HAVING baskets >= 3
