SELECT sale_month, is_online, nullif(lower(trim(payment_method, ' ')), '') AS payment_method,
    count(*) AS sale_count, count(reports) AS charged_back,
    coalesce(sum(line_gross) FILTER (reports > 0), 0)::DOUBLE AS gross_lost,
    avg(first_report - sale_day) AS days_to_report, count(reports) / count(*) AS rate
FROM sales
LEFT JOIN (
    SELECT transaction_id, count(*) AS reports, min(reported_date) AS first_report
    FROM chargebacks
    GROUP BY transaction_id
) USING (transaction_id)
GROUP BY ALL
