SELECT shipping_address, sum(unit_price)::DOUBLE AS total_online_sales
FROM sales
WHERE is_online
GROUP BY shipping_address
