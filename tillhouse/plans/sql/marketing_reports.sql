SELECT 'most_selling_products' AS report, product_id, NULL AS offer, NULL AS shipping_address,
    sum(amount)::DOUBLE AS measure
FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'most_redeemed_offers', NULL, offer, NULL, count(offer)
FROM sales GROUP BY offer
UNION ALL
SELECT 'most_redeemed_offers_per_product', product_id, offer, NULL, count(offer)
FROM sales WHERE product_id IS NOT NULL GROUP BY product_id, offer
UNION ALL
SELECT 'lowest_cities_online_sales', NULL, NULL, shipping_address, sum(unit_price)
FROM sales WHERE is_online GROUP BY shipping_address
