SELECT sale_day, load_date, (load_date - sale_day)::INTEGER AS days_late,
    count(*) AS sales_added,
    sum(line_gross)::DOUBLE AS gross_added,
    (sum(sum(line_gross)) OVER so_far)::DOUBLE AS gross_so_far,
    sum(count(*)) OVER so_far / sum(count(*)) OVER (PARTITION BY sale_day) AS completeness
FROM sales
WHERE sale_day IS NOT NULL
GROUP BY sale_day, load_date
WINDOW so_far AS (PARTITION BY sale_day ORDER BY load_date)
