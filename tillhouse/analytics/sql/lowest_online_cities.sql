SELECT city, count(*) AS sale_count, coalesce(sum(unit_price), 0)::DOUBLE AS total_online_sales,
    rank() OVER (ORDER BY coalesce(sum(unit_price), 0)) AS position
FROM (
    SELECT unit_price, string_split(shipping_address, ',') AS pieces,
        CASE WHEN len(pieces) >= 3 THEN nullif(lower(trim(pieces[-2], ' ')), '') END AS city
    FROM sales
    WHERE is_online
)
GROUP BY city
