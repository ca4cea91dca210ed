WITH daily AS (
    SELECT branch_id, sale_day, sum(line_gross) AS total
    FROM sales
    WHERE branch_id IS NOT NULL AND sale_day BETWEEN DATE '2023-12-01' AND DATE '2024-05-31'
    GROUP BY ALL
), calendar AS (
    SELECT branch_id,
        unnest(generate_series(DATE '2023-12-01', DATE '2024-05-31', INTERVAL 1 DAY))::DATE
            AS sale_day
    FROM (SELECT DISTINCT branch_id FROM daily)
), series AS (
    SELECT branch_id, sale_day, coalesce(total, 0) AS total
    FROM calendar LEFT JOIN daily USING (branch_id, sale_day)
)
SELECT branch_id, sale_day, total::DOUBLE AS gross,
    avg(total) OVER (PARTITION BY branch_id ORDER BY sale_day ROWS 6 PRECEDING) AS week_average,
    (lag(total, 7) OVER (PARTITION BY branch_id ORDER BY sale_day))::DOUBLE AS gross_week_before,
    (sum(total) OVER (PARTITION BY branch_id, month(sale_day) ORDER BY sale_day))::DOUBLE
        AS month_to_date
FROM series
