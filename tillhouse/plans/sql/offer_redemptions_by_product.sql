SELECT *
FROM (SELECT product_id, offer, count(offer) AS total_redemptions FROM sales GROUP BY ALL)
JOIN products USING (product_id)
