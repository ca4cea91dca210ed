SELECT drop_name, column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length
FROM drop_transactions
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (drop_name))))
GROUP BY ALL
