WITH listings AS (
    SELECT DISTINCT ON (branch_id, load_date) branch_id, load_date, nullif(class, '') AS class
    FROM branches
    ORDER BY class NULLS FIRST
)
SELECT sale_month, class, count(*) AS sale_count,
    count(DISTINCT sales.branch_id) AS branch_count, sum(line_gross)::DOUBLE AS gross
FROM sales
ASOF LEFT JOIN listings ON sales.branch_id = listings.branch_id AND sale_day >= listings.load_date
WHERE sale_day IS NOT NULL
GROUP BY ALL
